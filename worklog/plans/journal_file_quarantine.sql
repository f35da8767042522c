-- Journal file rows that are not usable journals, with the first rule they break.
SELECT path, author, file_name, reason FROM (
  SELECT DISTINCT path, author, file_name,
    CASE WHEN NOT regexp_matches(file_name, '^[0-9]{8} - [A-Za-z]{3}\.md$') THEN 'bad_name'
         WHEN try_strptime(substr(file_name, 1, 8), '%Y%m%d') IS NULL THEN 'bad_date'
         WHEN strftime(try_strptime(substr(file_name, 1, 8), '%Y%m%d'), '%a') <> substr(file_name, 12, 3) THEN 'wrong_day'
         WHEN length(body) = 0 THEN 'empty' END AS reason
  FROM journal_files
) WHERE reason IS NOT NULL
