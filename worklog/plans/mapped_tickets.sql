-- Titles whose label is not the unknown marker.
WITH rules_ok AS (
  SELECT r.* FROM project_rules r
  WHERE r.summary_mask IS NOT NULL AND r.project IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM project_rules e
                    WHERE e.summary_mask = r.summary_mask AND e.project IS NOT NULL AND e.rule_id < r.rule_id)
),
active AS (SELECT rule_id, summary_mask, project FROM rules_ok WHERE coalesce(status, 'A') = 'A'),
parsed AS (
  SELECT title_id,
         CASE WHEN d = '' THEN '0000000' WHEN length(d) >= 7 THEN d ELSE lpad(d, 7, '0') END AS ticket_id,
         regexp_extract(t, '(?s)^[^1-9]*[1-9][0-9]* *[:-] *(.*)', 1) AS subject
  FROM (SELECT title_id, coalesce(title, '') AS t,
               regexp_extract(replace(coalesce(title, ''), '–', '-'), '^[^1-9]*([1-9][0-9]*)', 1) AS d
        FROM ticket_titles)
),
tags0 AS (
  SELECT title_id, string_split(split_part(subject, '-', 1), ',') AS parts,
         CASE WHEN strpos(subject, '-') > 0 THEN substr(subject, strpos(subject, '-') + 1) ELSE subject END AS rest
  FROM parsed
),
tags1 AS (
  SELECT title_id, rest, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS tl
  FROM tags0
),
tags AS (
  SELECT title_id, CAST(i AS INTEGER) AS tag_pos, tl[i] AS tag, ' - ' || tl[i] || '-' || rest AS search_key
  FROM (SELECT title_id, rest, tl, unnest(range(1, len(tl) + 1)) AS i FROM tags1)
),
matches AS (
  SELECT t.title_id, t.tag_pos, t.tag, a.rule_id, a.project
  FROM tags t JOIN active a ON t.search_key ILIKE a.summary_mask
),
items AS (
  SELECT t.title_id, t.tag_pos, m.rule_id,
         CASE WHEN m.rule_id IS NULL OR m.project = '' THEN '? • ?' ELSE m.project END AS item
  FROM tags t LEFT JOIN matches m ON m.title_id = t.title_id AND m.tag_pos = t.tag_pos
),
labels AS (
  SELECT title_id, string_agg(item, ', ' ORDER BY tag_pos, coalesce(rule_id, -1)) AS label,
         CAST(count(DISTINCT CASE WHEN rule_id IS NOT NULL THEN tag_pos END) AS INTEGER) AS matched_tags
  FROM items GROUP BY title_id
),
classified AS (
  SELECT p.title_id, p.ticket_id, p.subject, coalesce(l.label, '') AS project,
         CAST(coalesce(l.matched_tags, 0) AS INTEGER) AS matched_tags
  FROM parsed p LEFT JOIN labels l USING (title_id)
)
SELECT * FROM classified WHERE project <> '? • ?'
