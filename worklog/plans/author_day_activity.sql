-- Journal hours and tracker notes per journal author and day.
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
)
, daily AS (
  SELECT author, journal_date AS day, CAST(sum(hours) AS DECIMAL(18,4)) AS hours, count(*) AS entries
  FROM entries GROUP BY 1, 2
), written AS (
  SELECT u.username AS author, CAST(make_timestamp(n.date_submitted * 1000000) AS DATE) AS day,
         count(*) AS notes, count(DISTINCT n.bug_id) AS issues
  FROM (SELECT DISTINCT * FROM bugnotes) n JOIN tracker_users u ON u.id = n.reporter_id
  WHERE u.username IN (SELECT author FROM journals)
  GROUP BY 1, 2
)
SELECT coalesce(d.author, w.author) AS author, coalesce(d.day, w.day) AS day,
       coalesce(d.hours, CAST(0 AS DECIMAL(18,4))) AS hours, coalesce(d.entries, 0) AS entries,
       coalesce(w.notes, 0) AS notes, coalesce(w.issues, 0) AS issues
FROM daily d FULL OUTER JOIN written w ON d.author = w.author AND d.day = w.day
