-- Slope of the yearly count over the two previous present years (0 with fewer).
WITH u AS (
  SELECT country, y AS year, incident_id FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y FROM cyber_incidents)
  WHERE y BETWEEN 2004 AND 2026 AND country IS NOT NULL
), s AS (SELECT country, year, count(DISTINCT incident_id) AS s FROM u GROUP BY country, year)
SELECT country, year, s,
       CASE WHEN lag(s, 2) OVER w IS NULL THEN 0.0
            ELSE CAST(lag(s, 1) OVER w - lag(s, 2) OVER w AS DOUBLE) END AS slope
FROM s WINDOW w AS (PARTITION BY country ORDER BY year)
