-- Yearly loss clipped to its 2nd and 98th percentiles across years.
WITH v AS (SELECT year, sum(loss_usd_approx) AS loss FROM defi_exploits WHERE year IS NOT NULL GROUP BY year),
q AS (SELECT quantile_cont(loss, 0.02) AS lo, quantile_cont(loss, 0.98) AS hi, count(loss) AS k FROM v)
SELECT year, loss, CASE WHEN k < 4 OR loss IS NULL THEN loss ELSE least(greatest(loss, lo), hi) END AS clipped
FROM v, q
