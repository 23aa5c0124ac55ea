-- Incidents reported and expected per event year, by the growth of older years' counts with the delay.
WITH r AS (
  SELECT year(event_date) AS e, greatest(year(ingested_at) - year(event_date), 0) AS d,
         greatest(year(event_date), year(ingested_at)) AS l
  FROM cyber_incidents WHERE event_date IS NOT NULL
), top AS (
  SELECT max(l) AS l, max(d) AS d FROM r
), g AS (
  SELECT k, coalesce((SELECT count(*) FROM r, top WHERE e <= top.l - k - 1 AND r.d <= k + 1)
                     / nullif((SELECT count(*) FROM r, top WHERE e <= top.l - k - 1 AND r.d <= k), 0), 1) AS growth
  FROM (SELECT unnest(range(top.d)) AS k FROM top)
), y AS (
  SELECT e, count(*) AS reported, coalesce((SELECT product(growth) FROM g, top WHERE k >= top.l - e), 1) AS growth
  FROM r GROUP BY e
)
SELECT CAST(e AS INTEGER) AS event_year, reported, reported * growth AS expected, 1 / growth AS share_reported FROM y
