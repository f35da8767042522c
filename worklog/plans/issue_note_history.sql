-- Note ordinal per issue by counting newer notes (a correlated COUNT).
WITH notes AS (SELECT DISTINCT * FROM bugnotes)
SELECT n.bug_id,
       CAST(1 + (SELECT count(*) FROM notes n2 WHERE n2.bug_id = n.bug_id
                 AND (n2.date_submitted > n.date_submitted
                      OR (n2.date_submitted = n.date_submitted AND n2.id > n.id))) AS INTEGER) AS seq,
       n.id AS note_id, n.note_type,
       substring(coalesce(u.realname, u.username), 1, 50) AS author,
       substring(replace(replace(replace(substring(t.note, 1, 200), '|', ''), chr(10), ' '), chr(13), ''), 1, 100) AS preview,
       strftime(make_timestamp(n.date_submitted * 1000000), '%m/%d/%Y %H:%M') AS submitted
FROM notes n
LEFT JOIN tracker_users u ON u.id = n.reporter_id
LEFT JOIN bugnote_texts t ON t.id = n.bugnote_text_id
