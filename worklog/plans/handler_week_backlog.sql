WITH days AS (
  SELECT unnest(range(min(changed_at) // 86400, max(changed_at) // 86400 + 1)) AS day, min(changed_at) AS lo FROM issue_history
),
weeks AS (SELECT day * 86400 AS t FROM days WHERE day % 7 = 3 AND day * 86400 >= lo),
states AS (
  SELECT w.t, h.bug_id, h.handler_id, h.status FROM weeks w JOIN issue_history h ON h.changed_at <= w.t
  QUALIFY row_number() OVER (PARTITION BY w.t, h.bug_id ORDER BY h.changed_at DESC, h.id DESC) = 1
)
SELECT u.id AS user_id, u.username, CAST(make_timestamp(t * 1000000) AS DATE) AS week_start, count(*) AS open_issues
FROM states JOIN tracker_users u ON u.id = handler_id LEFT JOIN issue_statuses s ON s.status_id = status
WHERE coalesce(lower(rtrim(s.status_name, ' ')), '') <> 'closed'
GROUP BY ALL
