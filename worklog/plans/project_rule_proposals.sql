-- Words of earlier subjects that, as masks, fit titles booked nearly always on one project.
WITH booked AS (
  SELECT booking_id, booked_at < TIMESTAMP '2024-05-01' AS early, trim(project, ' ') AS project,
         lower(trim(project, ' ')) AS project_key,
         regexp_extract(coalesce(title, ''), '(?s)^[^1-9]*[1-9][0-9]* *[:-] *(.*)', 1) AS subject
  FROM booked_titles WHERE trim(project, ' ') <> ''
),
tags AS (
  SELECT *, string_split(split_part(subject, '-', 1), ',') AS parts,
         CASE WHEN strpos(subject, '-') > 0 THEN substr(subject, strpos(subject, '-') + 1) ELSE subject END AS rest
  FROM booked
),
keys AS (
  SELECT DISTINCT booking_id, early, project, project_key, lower(' - ' || tag || '-' || rest) AS search_key
  FROM (SELECT *, unnest(CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END) AS tag FROM tags)
),
words AS (
  SELECT DISTINCT lower(unnest(regexp_extract_all(subject, '[\p{L}\p{Nd}]+'))) AS word FROM booked WHERE early
),
fits AS (
  SELECT DISTINCT '%' || word || '%' AS summary_mask, booking_id, early, project, project_key
  FROM words JOIN keys ON contains(search_key, word)
  WHERE '%' || word || '%' NOT IN (SELECT summary_mask FROM project_rules WHERE summary_mask IS NOT NULL)
),
totals AS (
  SELECT summary_mask, count(*) FILTER (early) AS titles, count(*) FILTER (NOT early) AS later_titles
  FROM fits GROUP BY summary_mask
),
by_project AS (
  SELECT summary_mask, min(project) FILTER (early) AS project, count(*) FILTER (early) AS correct,
         count(*) FILTER (NOT early) AS later_correct
  FROM fits GROUP BY summary_mask, project_key
)
SELECT summary_mask, project, titles, correct, later_titles, later_correct
FROM totals JOIN by_project USING (summary_mask)
WHERE titles >= 5 AND 10 * correct >= 9 * titles
