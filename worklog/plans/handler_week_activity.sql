-- Per user and Sunday week: notes written, issues noted, own issues noted, reminders received.
WITH notes AS (SELECT DISTINCT * FROM bugnotes),
wk AS (
  SELECT n.*, CAST(make_timestamp(n.date_submitted * 1000000) AS DATE) AS d FROM notes n
),
written AS (
  SELECT reporter_id AS user_id, d - CAST(dayofweek(d) AS INTEGER) AS week_start,
         count(*) AS notes_written, count(DISTINCT bug_id) AS issues_noted,
         count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM issues i WHERE i.id = wk.bug_id AND i.handler_id = wk.reporter_id)
                             THEN bug_id END) AS own_issues_noted
  FROM wk GROUP BY 1, 2
),
received AS (
  SELECT u.id AS user_id, wk.d - CAST(dayofweek(wk.d) AS INTEGER) AS week_start, count(DISTINCT wk.id) AS reminders_received
  FROM wk JOIN tracker_users u ON wk.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
  WHERE wk.note_type = 1
  GROUP BY 1, 2
)
SELECT u.username, coalesce(w.week_start, r.week_start) AS week_start,
       coalesce(w.notes_written, 0) AS notes_written, coalesce(w.issues_noted, 0) AS issues_noted,
       coalesce(w.own_issues_noted, 0) AS own_issues_noted, coalesce(r.reminders_received, 0) AS reminders_received
FROM written w FULL OUTER JOIN received r ON w.user_id = r.user_id AND w.week_start = r.week_start
JOIN tracker_users u ON u.id = coalesce(w.user_id, r.user_id)
