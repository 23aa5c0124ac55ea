-- Year and month of each health notice's breach date (three readable forms), year >= 2000.
WITH t AS (
  SELECT notice_id, regexp_replace(date_of_breach, '^\s+|\s+$', '', 'g') AS t FROM health_notices
), d AS (
  SELECT notice_id,
         CASE WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
              WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d')
              WHEN regexp_full_match(t, '\d{1,2} [A-Za-z]+ \d{4}') THEN try_strptime(lower(t), '%d %B %Y')
         END AS d
  FROM t
)
SELECT notice_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM d WHERE year(d) >= 2000
