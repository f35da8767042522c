-- Unanswered reminders on open issues: NOT EXISTS over later notes by the recipient.
WITH r AS (
  SELECT DISTINCT n.id AS note_id, u.id AS user_id, u.username, n.bug_id, n.date_submitted
  FROM bugnotes n
  JOIN tracker_users u ON n.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
  WHERE n.note_type = 1
)
SELECT username, count(*) AS unanswered, count(DISTINCT r.bug_id) AS issues,
       make_timestamp(min(r.date_submitted) * 1000000) AS oldest_at
FROM r
JOIN issues i ON i.id = r.bug_id
LEFT JOIN issue_statuses s ON s.status_id = i.status
WHERE coalesce(lower(rtrim(s.status_name)), '') <> 'closed'
  AND NOT EXISTS (SELECT 1 FROM bugnotes n2 WHERE n2.bug_id = r.bug_id AND n2.reporter_id = r.user_id
                  AND n2.date_submitted > r.date_submitted)
GROUP BY username
