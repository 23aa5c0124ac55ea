-- Dated paragraphs of each brief, 2006..2026, with a 60-character label.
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
)
SELECT brief_id, para_no, year, label, text FROM paras WHERE year BETWEEN 2006 AND 2026
