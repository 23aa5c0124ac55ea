-- Expanding-window folds per country after five training years.
WITH u AS (
  SELECT country, y AS year, incident_id FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y FROM cyber_incidents)
  WHERE y BETWEEN 2004 AND 2026 AND country IS NOT NULL
), s AS (SELECT country, year, count(DISTINCT incident_id) AS s FROM u GROUP BY country, year), l AS (
  SELECT country, year, CASE WHEN s >= quantile_cont(s, 0.75) OVER (PARTITION BY country) THEN 1 ELSE 0 END AS label
  FROM s
), f AS (
  SELECT country, CAST(row_number() OVER w - 1 AS INTEGER) AS fold, year AS test_year,
         CAST(coalesce(sum(label) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS n_pos
  FROM l WINDOW w AS (PARTITION BY country ORDER BY year)
)
SELECT country, fold, test_year, fold AS n_train, n_pos, (n_pos = 0 OR n_pos = fold) AS skipped
FROM f WHERE fold >= 5
