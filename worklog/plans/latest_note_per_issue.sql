-- Newest note per issue by a correlated NOT EXISTS.
WITH notes AS (SELECT DISTINCT * FROM bugnotes)
SELECT n.bug_id, n.id AS note_id, n.reporter_id, n.note_type,
       make_timestamp(n.date_submitted * 1000000) AS submitted_at,
       coalesce(u.realname, u.username) AS author, t.note
FROM notes n
LEFT JOIN tracker_users u ON u.id = n.reporter_id
LEFT JOIN bugnote_texts t ON t.id = n.bugnote_text_id
WHERE NOT EXISTS (
  SELECT 1 FROM notes n2
  WHERE n2.bug_id = n.bug_id
    AND (n2.date_submitted > n.date_submitted OR (n2.date_submitted = n.date_submitted AND n2.id > n.id)))
