WITH notes AS (SELECT DISTINCT * FROM bugnotes)
SELECT 'repeated_note_rows' AS problem, (SELECT count(*) FROM bugnotes) - (SELECT count(DISTINCT id) FROM bugnotes) AS rows
UNION ALL SELECT 'note_without_issue', count(*) FROM notes WHERE bug_id NOT IN (SELECT id FROM issues)
UNION ALL SELECT 'note_without_text', count(*) FROM notes WHERE bugnote_text_id NOT IN (SELECT id FROM bugnote_texts)
UNION ALL SELECT 'note_unknown_reporter', count(*) FROM notes WHERE reporter_id NOT IN (SELECT id FROM tracker_users)
UNION ALL SELECT 'text_without_note', count(*) FROM bugnote_texts WHERE id NOT IN (SELECT bugnote_text_id FROM notes)
UNION ALL SELECT 'issue_unknown_status', count(*) FROM issues WHERE status NOT IN (SELECT status_id FROM issue_statuses)
UNION ALL SELECT 'issue_unknown_project', count(*) FROM issues WHERE project_id NOT IN (SELECT id FROM tracker_projects)
UNION ALL SELECT 'issue_unknown_handler', count(*) FROM issues
          WHERE handler_id IS NOT NULL AND handler_id NOT IN (SELECT id FROM tracker_users)
