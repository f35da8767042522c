WITH notes AS (SELECT DISTINCT * FROM bugnotes)
SELECT n.id, n.bug_id, n.reporter_id, n.bugnote_text_id, n.note_type, n.note_attr, n.date_submitted,
       make_timestamp(n.date_submitted * 1000000) AS submitted_at,
       EXISTS (SELECT 1 FROM bugnote_texts t WHERE t.id = n.bugnote_text_id) AS has_text
FROM notes n
