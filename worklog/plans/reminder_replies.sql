-- Replies by a correlated MAX over the recipient's notes on the issue.
WITH r AS (
  SELECT DISTINCT n.id AS note_id, u.id AS user_id, n.bug_id, n.date_submitted
  FROM bugnotes n
  JOIN tracker_users u ON n.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
  WHERE n.note_type = 1
), l AS (
  SELECT r.*, (SELECT max(n2.date_submitted) FROM bugnotes n2
               WHERE n2.bug_id = r.bug_id AND n2.reporter_id = r.user_id) AS last_epoch
  FROM r
)
SELECT note_id, user_id, bug_id,
       make_timestamp(date_submitted * 1000000) AS reminded_at,
       make_timestamp(last_epoch * 1000000) AS last_note_at,
       CASE WHEN last_epoch > date_submitted THEN make_timestamp(last_epoch * 1000000) END AS reply_at,
       coalesce(last_epoch > date_submitted, false) AS replied
FROM l
