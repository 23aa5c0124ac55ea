-- Workforce measures as z-scores with the population standard deviation, in long form.
WITH l AS (
  SELECT country, year, feature, CAST(value AS DOUBLE) AS value
  FROM (UNPIVOT (SELECT country, year, ai_investment_busd, automation_rate_pct, employment_rate_pct, average_salary_usd, productivity_index, reskilling_investment_musd, ai_policy_index, job_displacement_m, job_creation_m, ai_readiness_score FROM workforce_panel)
        ON COLUMNS(* EXCLUDE (country, year)) INTO NAME feature VALUE value)
), s AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM l GROUP BY feature)
SELECT country, year, l.feature, CASE WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z
FROM l JOIN s USING (feature)
