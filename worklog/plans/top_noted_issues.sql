WITH notes AS (SELECT DISTINCT * FROM bugnotes),
per AS (
  SELECT p.name AS project, i.id AS issue_id, count(*) AS notes,
         make_timestamp(max(n.date_submitted) * 1000000) AS last_note_at
  FROM notes n JOIN issues i ON i.id = n.bug_id
  LEFT JOIN tracker_projects p ON p.id = i.project_id
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY project ORDER BY notes DESC, issue_id) AS INTEGER) AS rank FROM per
)
SELECT project, rank, issue_id, notes, last_note_at FROM r WHERE rank <= 5
