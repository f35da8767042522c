-- Reminder worklist per user: recipients by LIKE membership, the newest reminder
-- per (user, issue) and the top 10 by window ranks, replies by a correlated MAX.
WITH notes AS (SELECT DISTINCT * FROM bugnotes),
rem AS (
  SELECT u.id AS user_id, u.username, n.*
  FROM notes n
  JOIN tracker_users u
    ON n.note_type = 1 AND n.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
),
open_iss AS (
  SELECT i.*, s.status_name
  FROM issues i LEFT JOIN issue_statuses s ON s.status_id = i.status
  WHERE coalesce(lower(rtrim(s.status_name)), '') <> 'closed'
),
per AS (
  SELECT r.user_id, r.username, r.id AS note_id, r.bug_id, r.reporter_id, r.bugnote_text_id,
         r.date_submitted AS note_epoch, o.status, o.status_name, o.summary, o.last_updated,
         row_number() OVER (PARTITION BY r.user_id, r.bug_id ORDER BY r.date_submitted DESC, r.id DESC) AS rn
  FROM rem r JOIN open_iss o ON o.id = r.bug_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY note_epoch DESC, bug_id DESC) AS rnk
  FROM per WHERE rn = 1
),
kept AS (SELECT *, count(*) OVER (PARTITION BY username) AS kept FROM ranked WHERE rnk <= 10)
SELECT k.username,
       CAST(kept + 1 - rnk AS INTEGER) AS position,
       CAST(11 - (kept + 1 - rnk) AS INTEGER) AS countdown,
       strftime(make_timestamp(k.last_updated * 1000000), '%m/%d/%Y %H:%M') AS issue_updated,
       CAST(k.bug_id AS VARCHAR) AS issue_id,
       upper(coalesce(substring(k.status_name, 1, 1), CAST(k.status AS VARCHAR))) AS issue_status,
       substring(replace(k.summary, '|', ''), 1, 50) AS issue_summary,
       substring(coalesce(a.realname, a.username), 1, 50) AS note_author,
       substring(replace(replace(replace(substring(t.note, 1, 200), '|', ''), chr(10), ' '), chr(13), ''), 1, 100) AS note,
       strftime(make_timestamp(k.note_epoch * 1000000), '%m/%d/%Y %H:%M') AS note_submitted,
       coalesce((SELECT strftime(make_timestamp(max(n2.date_submitted) * 1000000), '%m/%d/%Y %H:%M')
                 FROM notes n2
                 WHERE n2.bug_id = k.bug_id AND n2.reporter_id = k.user_id
                   AND n2.date_submitted > k.note_epoch), '') AS reply_date
FROM kept k
LEFT JOIN tracker_users a ON a.id = k.reporter_id
LEFT JOIN bugnote_texts t ON t.id = k.bugnote_text_id
