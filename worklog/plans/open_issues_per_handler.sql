SELECT u.username, count(*) AS open_issues,
       make_timestamp(min(i.last_updated) * 1000000) AS oldest_update,
       make_timestamp(max(i.last_updated) * 1000000) AS newest_update,
       count(DISTINCT i.project_id) AS projects
FROM issues i
JOIN tracker_users u ON u.id = i.handler_id
LEFT JOIN issue_statuses s ON s.status_id = i.status
WHERE coalesce(lower(rtrim(s.status_name)), '') <> 'closed'
GROUP BY u.username
