-- Dollar loss stated in each dated paragraph with its multiplier word.
WITH lines AS (
  SELECT brief_id, unnest(string_split(body, chr(10))) AS line,
         unnest(generate_series(1, len(string_split(body, chr(10))))) AS i
  FROM incident_briefs
), marked AS (
  SELECT *, 1 + sum(CASE WHEN i > 1 AND regexp_matches(line, '^[A-Z][a-z]+ \d{4}:') THEN 1 ELSE 0 END)
                OVER (PARTITION BY brief_id ORDER BY i) AS para_no
  FROM lines
), parts AS (
  SELECT brief_id, CAST(para_no AS INTEGER) AS para_no, string_agg(line, chr(10) ORDER BY i) AS text
  FROM marked GROUP BY brief_id, para_no
), paras AS (
  SELECT brief_id, para_no, CAST(regexp_extract(text, '^[A-Z][a-z]+ (\d{4}):', 1) AS INTEGER) AS year,
         regexp_replace(substr(text, 1, 60), '^\s+|\s+$', '', 'g') AS label, text
  FROM parts WHERE regexp_matches(text, '^[A-Z][a-z]+ \d{4}:')
), m AS (
  SELECT brief_id, para_no,
         regexp_extract(text, '\$(\d[\d,.]*)\s*(million|billion|thousand)?', 1, 'i') AS num,
         lower(regexp_extract(text, '\$(\d[\d,.]*)\s*(million|billion|thousand)?', 2, 'i')) AS unit
  FROM paras WHERE year BETWEEN 2006 AND 2026
), s1 AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(lower(num), '^\s+|\s+$', '', 'g'),
                           '\[.*?\]', '', 'g'), '^\s+|\s+$', '', 'g') AS s FROM m
), s2 AS (
  SELECT brief_id, para_no, num, unit,
         replace(CASE WHEN regexp_full_match(s, '\d{1,3}(\.\d{3})+') THEN replace(s, '.', '')
                      WHEN regexp_full_match(s, '\d+,\d{1,2}(e[+-]\d+)?') THEN replace(s, ',', '.')
                      ELSE replace(s, ',', '') END, ' ', '') AS s
  FROM s1
), s3 AS (
  SELECT *, regexp_extract(s, '^([\d.]+)', 1) AS lead, regexp_extract(s, '^[\d.]+([kmb]?)', 1) AS u FROM s2
), n AS (
  SELECT brief_id, para_no, num, unit,
         CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(s AS DOUBLE)
              WHEN regexp_full_match(lead, '(\d+\.?\d*|\.\d+)') THEN CAST(lead AS DOUBLE) *
                   CASE u WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 ELSE 1 END END AS n
  FROM s3
)
SELECT brief_id, para_no,
       CASE WHEN num <> '' THEN n * CASE unit WHEN 'million' THEN 1e6 WHEN 'billion' THEN 1e9
                                              WHEN 'thousand' THEN 1e3 ELSE 1 END END AS loss_usd
FROM n
