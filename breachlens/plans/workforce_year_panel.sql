-- Per year over all countries: workforce means, investment spread and year-on-year deltas.
WITH p AS (
  SELECT year, avg(ai_investment_busd) AS ai_investment_mean, stddev_samp(ai_investment_busd) AS ai_investment_std,
         avg(automation_rate_pct) AS automation_rate, avg(ai_policy_index) AS ai_policy_index,
         avg(job_displacement_m) AS job_displacement, avg(job_creation_m) AS job_creation,
         avg(ai_readiness_score) AS ai_readiness, avg(productivity_index) AS productivity_index,
         avg(reskilling_investment_musd) AS reskilling_investment
  FROM workforce_panel GROUP BY year
)
SELECT *, coalesce(ai_investment_mean - lag(ai_investment_mean) OVER w, 0) AS ai_investment_mean_delta,
       coalesce(automation_rate - lag(automation_rate) OVER w, 0) AS automation_rate_delta,
       coalesce(job_displacement - lag(job_displacement) OVER w, 0) AS job_displacement_delta,
       coalesce(ai_readiness - lag(ai_readiness) OVER w, 0) AS ai_readiness_delta
FROM p WINDOW w AS (ORDER BY year)
