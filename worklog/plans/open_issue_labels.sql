SELECT i.id, CAST(i.id AS VARCHAR) AS issue_id,
       upper(coalesce(substring(s.status_name, 1, 1), CAST(i.status AS VARCHAR))) AS issue_status,
       substring(replace(i.summary, '|', ''), 1, 50) AS issue_summary,
       p.name AS project, u.username AS handler,
       make_timestamp(i.last_updated * 1000000) AS updated_at
FROM issues i
LEFT JOIN issue_statuses s ON s.status_id = i.status
LEFT JOIN tracker_projects p ON p.id = i.project_id
LEFT JOIN tracker_users u ON u.id = i.handler_id
WHERE coalesce(lower(rtrim(s.status_name)), '') <> 'closed'
