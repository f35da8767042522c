WITH rows AS (
  SELECT h.*, coalesce(lower(rtrim(s.status_name, ' ')), '') <> 'closed' AS is_open
  FROM (SELECT DISTINCT * FROM issue_history) h LEFT JOIN issue_statuses s ON s.status_id = h.status
),
ordered AS (
  SELECT *, lag(is_open) OVER w AS was_open, least(coalesce(lead(changed_at) OVER w, 1719792000), 1719792000) AS until,
         row_number() OVER w AS n, count(*) OVER (PARTITION BY bug_id) AS total
  FROM rows WINDOW w AS (PARTITION BY bug_id ORDER BY changed_at, id)
),
last_open AS (SELECT bug_id, max(n) FILTER (WHERE is_open) AS n FROM ordered GROUP BY bug_id)
SELECT o.bug_id AS issue_id, make_timestamp(min(changed_at) * 1000000) AS first_at,
       make_timestamp(min(changed_at) FILTER (WHERE o.n > coalesce(l.n, 0)) * 1000000) AS closed_at,
       count(*) FILTER (WHERE is_open AND NOT was_open) AS reopens,
       count(DISTINCT handler_id) AS handlers,
       CAST(coalesce(sum(greatest(until - changed_at, 0)) FILTER (WHERE is_open), 0) AS BIGINT) AS open_seconds
FROM ordered o JOIN last_open l USING (bug_id) GROUP BY o.bug_id
