-- Reminder recipients by LIKE membership of '|<id>|' in the recipient list.
SELECT DISTINCT n.id AS note_id, u.id AS user_id, u.username, n.bug_id,
       make_timestamp(n.date_submitted * 1000000) AS reminded_at
FROM bugnotes n
JOIN tracker_users u ON n.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
WHERE n.note_type = 1
