-- Journal hours per tracker issue.
WITH files AS (SELECT DISTINCT path, author, file_name, body FROM journal_files),
journals AS (
  SELECT author, CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS journal_date, file_name, body
  FROM files
  WHERE regexp_matches(file_name, '^[0-9]{8} - [A-Za-z]{3}\.md$')
    AND try_strptime(substr(file_name, 1, 8), '%Y%m%d') IS NOT NULL
    AND strftime(try_strptime(substr(file_name, 1, 8), '%Y%m%d'), '%a') = substr(file_name, 12, 3)
    AND length(body) > 0
),
lines0 AS (SELECT author, journal_date, string_split(replace(body, chr(13), ''), chr(10)) AS l FROM journals),
lines AS (
  SELECT author, journal_date, CAST(i AS INTEGER) AS line_no, l[i] AS line
  FROM (SELECT author, journal_date, l, unnest(range(1, len(l) + 1)) AS i FROM lines0)
),
tok0 AS (
  SELECT author, journal_date, line_no, line,
         CASE WHEN regexp_matches(line, '^#+ M[0-9]{7} - ') THEN 'heading'
              WHEN regexp_matches(line, '(?s)^TSTime:.') THEN 'time'
              WHEN regexp_matches(line, '(?s)^TSProject:.') THEN 'project' END AS kind
  FROM lines
),
tok AS (
  SELECT author, journal_date, line_no, kind,
         CAST(row_number() OVER (PARTITION BY author, journal_date ORDER BY line_no) AS INTEGER) AS seq,
         CASE WHEN kind = 'heading' THEN regexp_replace(line, '^#+ ', '') ELSE line END AS text
  FROM tok0 WHERE kind IS NOT NULL
),
tokens AS (
  SELECT *, trim(split_part(text, ':', 1), ' ') AS key, trim(split_part(text, ':', 2), ' ') AS value FROM tok
),
entries AS (
  SELECT h.author, h.journal_date, h.seq, h.key AS heading, t.value AS hours_text, p.value AS project,
         coalesce(CAST(round(TRY_CAST(nullif(regexp_extract(t.value,
             '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE), 4) AS DECIMAL(18,4)),
             CAST(0 AS DECIMAL(18,4))) AS hours
  FROM tokens h
  JOIN tokens t ON t.author = h.author AND t.journal_date = h.journal_date AND t.seq = h.seq + 1 AND t.kind = 'time'
  JOIN tokens p ON p.author = h.author AND p.journal_date = h.journal_date AND p.seq = h.seq + 2 AND p.kind = 'project'
  WHERE h.kind = 'heading' AND t.value <> '0'
), rules_ok AS (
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
SELECT i.id AS issue_id, s.status_name, coalesce(lower(rtrim(s.status_name)), '') <> 'closed' AS open,
       u.username AS handler, CAST(sum(e.hours) AS DECIMAL(18,4)) AS hours, count(DISTINCT e.author) AS authors,
       max(e.journal_date) AS last_date
FROM entries e
JOIN issues i ON i.id = CAST(substr(e.heading, 2, 7) AS BIGINT)
LEFT JOIN issue_statuses s ON s.status_id = i.status
LEFT JOIN tracker_users u ON u.id = i.handler_id
GROUP BY i.id, s.status_name, u.username
