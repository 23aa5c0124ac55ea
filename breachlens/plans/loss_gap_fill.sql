-- Yearly loss on the 2004-2026 spine, interior gaps interpolated, then carried at most two years.
WITH v AS (
  SELECT CAST(year AS INTEGER) AS year, sum(loss_usd_approx) AS loss
  FROM defi_exploits WHERE year IS NOT NULL GROUP BY year
), s AS (
  SELECT CAST(g AS INTEGER) AS year, v.loss FROM range(2004, 2027) t(g) LEFT JOIN v ON v.year = g
), k AS (
  SELECT *,
    last_value(loss IGNORE NULLS) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv,
    last_value(CASE WHEN loss IS NOT NULL THEN year END IGNORE NULLS)
      OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS py,
    first_value(loss IGNORE NULLS) OVER (ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN loss IS NOT NULL THEN year END IGNORE NULLS)
      OVER (ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ny
  FROM s
), i AS (
  SELECT year, loss, coalesce(loss, pv + (nv - pv) * (year - py) / (ny - py)) AS f FROM k
)
SELECT year, loss,
       last_value(f IGNORE NULLS) OVER (ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS filled
FROM i
