-- Notes, status changes and logged hours of each issue in one ordered list.
WITH users AS (SELECT DISTINCT id, username FROM tracker_users),
texts AS (SELECT DISTINCT id, note FROM bugnote_texts),
statuses AS (SELECT DISTINCT status_id, status_name FROM issue_statuses),
history AS (SELECT DISTINCT * FROM issue_history),
changes AS (
  SELECT h.* FROM history h
  WHERE h.status IS DISTINCT FROM (
    SELECT coalesce(max_by(b.status, (b.changed_at, b.id)), -1) FROM history b
    WHERE b.bug_id = h.bug_id AND (b.changed_at, b.id) < (h.changed_at, h.id))
),
events AS (
  SELECT n.bug_id AS issue_id, make_timestamp(n.date_submitted * 1000000) AS "at", 'note' AS kind, u.username AS who,
         substring(replace(replace(replace(substring(t.note, 1, 200), '|', ''), chr(10), ' '), chr(13), ''), 1, 100) AS detail,
         CAST(NULL AS DECIMAL(18,4)) AS hours, n.id AS event_id
  FROM (SELECT DISTINCT * FROM bugnotes) n
  LEFT JOIN users u ON u.id = n.reporter_id
  LEFT JOIN texts t ON t.id = n.bugnote_text_id
  UNION ALL
  SELECT c.bug_id, make_timestamp(c.changed_at * 1000000), 'status', u.username,
         coalesce(s.status_name, CAST(c.status AS VARCHAR)), NULL, c.id
  FROM changes c LEFT JOIN users u ON u.id = c.user_id LEFT JOIN statuses s ON s.status_id = c.status
  UNION ALL
  SELECT CAST(substr(e.heading, 2, 7) AS BIGINT), CAST(e.journal_date AS TIMESTAMP), 'hours', e.author, e.project, e.hours, e.seq
  FROM (SELECT DISTINCT * FROM {time_entries}) e
)
SELECT issue_id,
       row_number() OVER (PARTITION BY issue_id ORDER BY "at" NULLS FIRST, kind, who NULLS FIRST, event_id) AS position,
       "at", kind, who, detail, hours
FROM events
WHERE issue_id IN (SELECT id FROM issues)
