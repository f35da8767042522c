WITH r AS (
  SELECT DISTINCT n.id AS note_id, u.id AS user_id, u.username, n.bug_id, n.date_submitted
  FROM bugnotes n
  JOIN tracker_users u ON n.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
  WHERE n.note_type = 1
), x AS (
  SELECT r.*, EXISTS (SELECT 1 FROM bugnotes n2 WHERE n2.bug_id = r.bug_id AND n2.reporter_id = r.user_id
                      AND n2.date_submitted > r.date_submitted) AS answered
  FROM r
)
SELECT username, CAST(date_trunc('month', make_timestamp(date_submitted * 1000000)) AS DATE) AS month,
       count(*) AS received, count(*) FILTER (WHERE answered) AS answered,
       CAST(count(*) FILTER (WHERE answered) AS DOUBLE) / count(*) AS answer_rate
FROM x GROUP BY 1, 2
