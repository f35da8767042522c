WITH notes AS (SELECT DISTINCT * FROM bugnotes)
SELECT p.name AS project, CAST(make_timestamp(n.date_submitted * 1000000) AS DATE) AS day,
       count(*) AS notes, count(*) FILTER (WHERE n.note_type = 1) AS reminders,
       count(DISTINCT n.bug_id) AS issues, count(DISTINCT n.reporter_id) AS writers
FROM notes n
LEFT JOIN issues i ON i.id = n.bug_id
LEFT JOIN tracker_projects p ON p.id = i.project_id
GROUP BY 1, 2
