-- Running total of incidents per country.
WITH u AS (
  SELECT country, y AS year, incident_id FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y FROM cyber_incidents)
  WHERE y BETWEEN 2004 AND 2026 AND country IS NOT NULL
), s AS (SELECT country, year, count(DISTINCT incident_id) AS s FROM u GROUP BY country, year)
SELECT country, year, s,
       CAST(sum(s) OVER (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM s
