from pyspark.sql import functions as F

from worklog.operators import classify as cl
from worklog.sources import rules as rl

# Worked example rules and titles (invented for the test).
RULES = [
    (1, "% - Web - %", "Site", "A"),
    (2, "% - Ops - %", "Infra", "A"),
    (3, "% - Old - %", "Retired", "I"),
    (4, "%urgent%", "Support", "A"),
]
CASES = [
    ("0001234: web - Fix export", "0001234", "web - Fix export", "Site", 1),
    ("M55 - Web,Ops - Deploy", "0000055", "Web,Ops - Deploy", "? • ?, Infra", 1),
    ("56: Old - Cleanup", "0000056", "Old - Cleanup", "? • ?", 0),
    ("12345678: Ops - urgent patch", "12345678", "Ops - urgent patch", "Infra, Support", 1),
    ("77 – Web - En dash", "0000077", "", "", 0),
    ("no digits", "0000000", "", "", 0),
    (None, "0000000", "", "", 0),
    ("0:5 x", "0000005", "", "", 0),
]


def _frames(spark):
    rules = spark.createDataFrame(
        [(r, m, p, s, None, None) for r, m, p, s in RULES],
        "rule_id bigint, summary_mask string, project string, status string, created_at timestamp, modified_at timestamp",
    )
    titles = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "title_id bigint, title string")
    return titles, rl.active_rules(rl.load_project_rules(rules))


def test_worked_examples(spark):
    titles, rules = _frames(spark)
    got = {r.title_id: r for r in cl.classify(titles, rules).collect()}
    for i, (_, ticket, subject, project, matched) in enumerate(CASES):
        assert (got[i].ticket_id, got[i].subject, got[i].project, got[i].matched_tags) == (
            ticket, subject, project, matched), CASES[i]


def test_normalize_trims_tags_and_reads_en_dash(spark):
    titles, rules = _frames(spark)
    got = {r.title_id: r for r in cl.classify(titles, rules, normalize=True).collect()}
    assert got[1].project == "Site, Infra"
    assert got[4].subject == "Web - En dash" and got[4].project == "Site"


def test_tags_keep_inner_empty_and_drop_final_empty(spark):
    parsed = spark.createDataFrame([(1, "A,,B - x"), (2, "A, - y"), (3, "")], "title_id bigint, subject string")
    tags = [(r.title_id, r.tag_pos, r.tag, r.search_key) for r in cl.subject_tags(parsed).orderBy("title_id", "tag_pos").collect()]
    assert tags == [
        (1, 1, "A", " - A- x"), (1, 2, "", " - - x"), (1, 3, "B ", " - B - x"),
        (2, 1, "A", " - A- y"), (2, 2, " ", " -  - y"),
    ]


def test_backslash_in_mask_is_literal(spark):
    tags = spark.createDataFrame([(1, 1, "t", " - a\\b - x"), (2, 1, "t", " - ab - x")],
                                 "title_id bigint, tag_pos int, tag string, search_key string")
    rules = spark.createDataFrame([(9, "%a\\b%", "P"), (10, "%x\\", "Q")], "rule_id bigint, summary_mask string, project string")
    got = sorted((r.title_id, r.rule_id) for r in cl.match_rules(tags, rules).collect())
    assert got == [(1, 9)]


def test_headers_decode_placeholders_and_take_link_targets(spark):
    df = spark.createDataFrame([(1, "0000042", "50%2 off %1", "Site%3")],
                               "title_id bigint, ticket_id string, subject string, project string")
    header = cl.render_headers(df, id_prefix="M").collect()[0].header.split("\r\n")
    assert header[0] == "# M0000042 - 50- off *" and header[8] == "TSProject: Site+"
    assert len(header) == 11
    links = {name: F.concat(F.lit("https://tracker/"), F.col("ticket_id")) for name in
             ("Project", "Project Folder", "Progress", "Event Log", "Design", "SVN")}
    custom = cl.render_headers(df, links=links).collect()[0].header.split("\r\n")
    assert custom[1] == "[Project](https://tracker/0000042)"
