-- Yearly outside series from state notices, carried one present year forward.
WITH y AS (
  SELECT *, CAST(year AS INTEGER) AS y FROM state_notices WHERE regexp_full_match(year, '\d+')
), p AS (
  SELECT y AS year, count(*) AS total,
         median(days_to_identify) AS days_to_identify, median(days_of_exposure) AS days_exposure,
         count(*) FILTER (WHERE data_breach_cause = 'Cyberattack') AS cyber,
         count(*) FILTER (WHERE data_breach_cause = 'Cyberattack' AND cyberattack_type = 'Ransomware') AS ransom,
         count(*) FILTER (WHERE industry_type = 'Finance') AS fin,
         count(*) FILTER (WHERE industry_type = 'Health') AS health,
         count(*) FILTER (WHERE coalesce(regexp_matches(residents_affected_range,
                          '10,000|50,000|100,000|250,000|500,000|1,000,000|\+'), false)) AS large
  FROM y WHERE y BETWEEN 2016 AND 2026 GROUP BY y
), v AS (
  SELECT year, total, CAST(days_to_identify AS DOUBLE) AS days_to_identify,
         CAST(days_exposure AS DOUBLE) AS days_exposure,
         CASE WHEN cyber > 0 THEN ransom / cyber ELSE 0.0 END AS ransomware_frac,
         fin / total AS finance_frac, health / total AS health_frac, large / total AS large_frac,
         CASE WHEN lag(total) OVER (ORDER BY year) IS NULL THEN 0.0
              ELSE total / lag(total) OVER (ORDER BY year) - 1 END AS yoy_growth
  FROM p
)
SELECT year, lag(total) OVER w AS total_lag1, lag(days_to_identify) OVER w AS days_to_identify_lag1,
       lag(days_exposure) OVER w AS days_exposure_lag1, lag(ransomware_frac) OVER w AS ransomware_frac_lag1,
       lag(finance_frac) OVER w AS finance_frac_lag1, lag(health_frac) OVER w AS health_frac_lag1,
       lag(large_frac) OVER w AS large_frac_lag1, lag(yoy_growth) OVER w AS yoy_growth_lag1
FROM v WINDOW w AS (ORDER BY year)
