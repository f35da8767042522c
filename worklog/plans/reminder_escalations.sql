-- Latest reminder per (user, open issue), unanswered and older than 14 days on
-- 2024-07-01 00:00 UTC (epoch 1719792000); recipients by LIKE membership.
WITH r AS (
  SELECT DISTINCT n.id AS note_id, u.id AS user_id, u.username, n.bug_id, n.reporter_id, n.date_submitted
  FROM bugnotes n
  JOIN tracker_users u ON n.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
  WHERE n.note_type = 1
), latest AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, bug_id) AS reminders,
         row_number() OVER (PARTITION BY user_id, bug_id ORDER BY date_submitted DESC, note_id DESC) AS rn
  FROM r
)
SELECT l.username, l.bug_id, w.username AS reminded_by,
       make_timestamp(l.date_submitted * 1000000) AS reminded_at,
       CAST(floor((1719792000 - l.date_submitted) / 86400) AS INTEGER) AS waiting_days,
       l.reminders
FROM latest l
JOIN issues i ON i.id = l.bug_id
LEFT JOIN issue_statuses s ON s.status_id = i.status
LEFT JOIN tracker_users w ON w.id = l.reporter_id
WHERE l.rn = 1
  AND coalesce(lower(rtrim(s.status_name)), '') <> 'closed'
  AND NOT EXISTS (SELECT 1 FROM bugnotes n2 WHERE n2.bug_id = l.bug_id AND n2.reporter_id = l.user_id
                  AND n2.date_submitted > l.date_submitted)
  AND 1719792000 - l.date_submitted > 14 * 86400
