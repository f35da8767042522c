-- Cut-off 2024-07-01 00:00:00 UTC is epoch 1719792000; 30 days are 2592000 seconds.
WITH a AS (
  SELECT i.id, u.username AS handler,
         greatest(i.last_updated,
                  coalesce((SELECT max(n.date_submitted) FROM bugnotes n WHERE n.bug_id = i.id), i.last_updated)) AS act
  FROM issues i
  JOIN tracker_users u ON u.id = i.handler_id
  LEFT JOIN issue_statuses s ON s.status_id = i.status
  WHERE coalesce(lower(rtrim(s.status_name)), '') <> 'closed'
)
SELECT id, handler, make_timestamp(act * 1000000) AS last_activity,
       CAST(floor((1719792000 - act) / 86400) AS INTEGER) AS idle_days
FROM a WHERE act < 1719792000 - 2592000
