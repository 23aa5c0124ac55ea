-- Pearson correlation of every pair of workforce measures over rows where both are present.
SELECT 'ai_investment_busd' AS feature_a, 'automation_rate_pct' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND automation_rate_pct IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND automation_rate_pct IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 AND stddev_samp(automation_rate_pct) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, automation_rate_pct) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'employment_rate_pct' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND employment_rate_pct IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND employment_rate_pct IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 AND stddev_samp(employment_rate_pct) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, employment_rate_pct) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'average_salary_usd' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND average_salary_usd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND average_salary_usd IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 AND stddev_samp(average_salary_usd) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, average_salary_usd) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'productivity_index' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND productivity_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND productivity_index IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, productivity_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'reskilling_investment_musd' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND reskilling_investment_musd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND reskilling_investment_musd IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, reskilling_investment_musd) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'ai_policy_index' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND ai_policy_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND ai_policy_index IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, ai_policy_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'job_displacement_m' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND job_displacement_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND job_displacement_m IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, job_displacement_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_investment_busd' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_investment_busd IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(ai_investment_busd) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'employment_rate_pct' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND employment_rate_pct IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND employment_rate_pct IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 AND stddev_samp(employment_rate_pct) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, employment_rate_pct) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'average_salary_usd' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND average_salary_usd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND average_salary_usd IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 AND stddev_samp(average_salary_usd) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, average_salary_usd) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'productivity_index' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND productivity_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND productivity_index IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, productivity_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'reskilling_investment_musd' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND reskilling_investment_musd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND reskilling_investment_musd IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, reskilling_investment_musd) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'ai_policy_index' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND ai_policy_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND ai_policy_index IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, ai_policy_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'job_displacement_m' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND job_displacement_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND job_displacement_m IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, job_displacement_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'automation_rate_pct' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE automation_rate_pct IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(automation_rate_pct) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature_a, 'average_salary_usd' AS feature_b, count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND average_salary_usd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND average_salary_usd IS NOT NULL) >= 2 AND stddev_samp(employment_rate_pct) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 AND stddev_samp(average_salary_usd) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, average_salary_usd) END AS r FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature_a, 'productivity_index' AS feature_b, count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND productivity_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND productivity_index IS NOT NULL) >= 2 AND stddev_samp(employment_rate_pct) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, productivity_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature_a, 'reskilling_investment_musd' AS feature_b, count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND reskilling_investment_musd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND reskilling_investment_musd IS NOT NULL) >= 2 AND stddev_samp(employment_rate_pct) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, reskilling_investment_musd) END AS r FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature_a, 'ai_policy_index' AS feature_b, count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND ai_policy_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND ai_policy_index IS NOT NULL) >= 2 AND stddev_samp(employment_rate_pct) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, ai_policy_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature_a, 'job_displacement_m' AS feature_b, count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND job_displacement_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND job_displacement_m IS NOT NULL) >= 2 AND stddev_samp(employment_rate_pct) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, job_displacement_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(employment_rate_pct) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE employment_rate_pct IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(employment_rate_pct) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'average_salary_usd' AS feature_a, 'productivity_index' AS feature_b, count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND productivity_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND productivity_index IS NOT NULL) >= 2 AND stddev_samp(average_salary_usd) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, productivity_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'average_salary_usd' AS feature_a, 'reskilling_investment_musd' AS feature_b, count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND reskilling_investment_musd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND reskilling_investment_musd IS NOT NULL) >= 2 AND stddev_samp(average_salary_usd) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, reskilling_investment_musd) END AS r FROM workforce_panel
UNION ALL
SELECT 'average_salary_usd' AS feature_a, 'ai_policy_index' AS feature_b, count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND ai_policy_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND ai_policy_index IS NOT NULL) >= 2 AND stddev_samp(average_salary_usd) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, ai_policy_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'average_salary_usd' AS feature_a, 'job_displacement_m' AS feature_b, count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND job_displacement_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND job_displacement_m IS NOT NULL) >= 2 AND stddev_samp(average_salary_usd) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, job_displacement_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'average_salary_usd' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(average_salary_usd) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'average_salary_usd' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE average_salary_usd IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(average_salary_usd) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'productivity_index' AS feature_a, 'reskilling_investment_musd' AS feature_b, count(*) FILTER (WHERE productivity_index IS NOT NULL AND reskilling_investment_musd IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE productivity_index IS NOT NULL AND reskilling_investment_musd IS NOT NULL) >= 2 AND stddev_samp(productivity_index) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, reskilling_investment_musd) END AS r FROM workforce_panel
UNION ALL
SELECT 'productivity_index' AS feature_a, 'ai_policy_index' AS feature_b, count(*) FILTER (WHERE productivity_index IS NOT NULL AND ai_policy_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE productivity_index IS NOT NULL AND ai_policy_index IS NOT NULL) >= 2 AND stddev_samp(productivity_index) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, ai_policy_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'productivity_index' AS feature_a, 'job_displacement_m' AS feature_b, count(*) FILTER (WHERE productivity_index IS NOT NULL AND job_displacement_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE productivity_index IS NOT NULL AND job_displacement_m IS NOT NULL) >= 2 AND stddev_samp(productivity_index) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, job_displacement_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'productivity_index' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE productivity_index IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE productivity_index IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(productivity_index) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'productivity_index' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE productivity_index IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE productivity_index IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(productivity_index) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'reskilling_investment_musd' AS feature_a, 'ai_policy_index' AS feature_b, count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND ai_policy_index IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND ai_policy_index IS NOT NULL) >= 2 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, ai_policy_index) END AS r FROM workforce_panel
UNION ALL
SELECT 'reskilling_investment_musd' AS feature_a, 'job_displacement_m' AS feature_b, count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND job_displacement_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND job_displacement_m IS NOT NULL) >= 2 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, job_displacement_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'reskilling_investment_musd' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'reskilling_investment_musd' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE reskilling_investment_musd IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_policy_index' AS feature_a, 'job_displacement_m' AS feature_b, count(*) FILTER (WHERE ai_policy_index IS NOT NULL AND job_displacement_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_policy_index IS NOT NULL AND job_displacement_m IS NOT NULL) >= 2 AND stddev_samp(ai_policy_index) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 THEN corr(ai_policy_index, job_displacement_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_policy_index' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE ai_policy_index IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_policy_index IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(ai_policy_index) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 THEN corr(ai_policy_index, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'ai_policy_index' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE ai_policy_index IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE ai_policy_index IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(ai_policy_index) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 THEN corr(ai_policy_index, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'job_displacement_m' AS feature_a, 'job_creation_m' AS feature_b, count(*) FILTER (WHERE job_displacement_m IS NOT NULL AND job_creation_m IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE job_displacement_m IS NOT NULL AND job_creation_m IS NOT NULL) >= 2 AND stddev_samp(job_displacement_m) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 THEN corr(job_displacement_m, job_creation_m) END AS r FROM workforce_panel
UNION ALL
SELECT 'job_displacement_m' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE job_displacement_m IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE job_displacement_m IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(job_displacement_m) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 THEN corr(job_displacement_m, ai_readiness_score) END AS r FROM workforce_panel
UNION ALL
SELECT 'job_creation_m' AS feature_a, 'ai_readiness_score' AS feature_b, count(*) FILTER (WHERE job_creation_m IS NOT NULL AND ai_readiness_score IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE job_creation_m IS NOT NULL AND ai_readiness_score IS NOT NULL) >= 2 AND stddev_samp(job_creation_m) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE job_creation_m IS NOT NULL) > 0 THEN corr(job_creation_m, ai_readiness_score) END AS r FROM workforce_panel
