-- Assigned worklist per user, written with a correlated NOT EXISTS for the newest
-- note (instead of the job's aggregation) and window ranks for the top 15.
WITH notes AS (SELECT DISTINCT * FROM bugnotes),
open_iss AS (
  SELECT i.*, u.username, s.status_name
  FROM issues i
  JOIN tracker_users u ON i.handler_id = u.id
  LEFT JOIN issue_statuses s ON s.status_id = i.status
  WHERE coalesce(lower(rtrim(s.status_name)), '') <> 'closed'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY last_updated DESC, id DESC) AS rnk
  FROM open_iss
),
kept AS (SELECT *, count(*) OVER (PARTITION BY username) AS kept FROM ranked WHERE rnk <= 15),
newest AS (
  SELECT k.*, n.reporter_id AS note_reporter, n.bugnote_text_id, n.date_submitted AS note_epoch
  FROM kept k
  LEFT JOIN notes n ON n.bug_id = k.id
   AND NOT EXISTS (
     SELECT 1 FROM notes n2
     WHERE n2.bug_id = n.bug_id
       AND (n2.date_submitted > n.date_submitted
            OR (n2.date_submitted = n.date_submitted AND n2.id > n.id)))
)
SELECT nw.username,
       CAST(kept + 1 - rnk AS INTEGER) AS position,
       CAST(16 - (kept + 1 - rnk) AS INTEGER) AS countdown,
       strftime(make_timestamp(nw.last_updated * 1000000), '%m/%d/%Y %H:%M') AS issue_updated,
       CAST(nw.id AS VARCHAR) AS issue_id,
       upper(coalesce(substring(nw.status_name, 1, 1), CAST(nw.status AS VARCHAR))) AS issue_status,
       substring(replace(nw.summary, '|', ''), 1, 50) AS issue_summary,
       substring(coalesce(a.realname, a.username), 1, 50) AS note_author,
       substring(replace(replace(replace(substring(t.note, 1, 200), '|', ''), chr(10), ' '), chr(13), ''), 1, 100) AS note,
       strftime(make_timestamp(nw.note_epoch * 1000000), '%m/%d/%Y %H:%M') AS note_submitted
FROM newest nw
LEFT JOIN tracker_users a ON a.id = nw.note_reporter
LEFT JOIN bugnote_texts t ON t.id = nw.bugnote_text_id
