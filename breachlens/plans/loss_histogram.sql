-- Forty equal-width bins of ln(1 + loss).
WITH x AS (SELECT ln(1 + loss_usd_approx) AS x FROM defi_exploits WHERE loss_usd_approx IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40 AS width FROM x),
b AS (
  SELECT CASE WHEN width > 0 THEN CAST(least(floor((x - lo) / width), 39) AS INTEGER) ELSE 0 END AS bin,
         lo, width
  FROM x, r
)
SELECT bin, any_value(lo) + bin * any_value(width) AS bin_lo, count(*) AS n FROM b GROUP BY bin
