-- Largest absolute correlation of each workforce measure with any earlier one; dropped above 0.90.
SELECT feature, position, max_abs_corr, coalesce(max_abs_corr > 0.90, false) AS dropped FROM (
SELECT 'ai_investment_busd' AS feature, 1 AS position, CAST(NULL AS DOUBLE) AS max_abs_corr
UNION ALL
SELECT 'automation_rate_pct' AS feature, 2 AS position, abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 AND stddev_samp(automation_rate_pct) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, automation_rate_pct) END) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'employment_rate_pct' AS feature, 3 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 AND stddev_samp(employment_rate_pct) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, employment_rate_pct) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 AND stddev_samp(employment_rate_pct) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, employment_rate_pct) END)) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'average_salary_usd' AS feature, 4 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 AND stddev_samp(average_salary_usd) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, average_salary_usd) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 AND stddev_samp(average_salary_usd) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, average_salary_usd) END), abs(CASE WHEN stddev_samp(employment_rate_pct) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 AND stddev_samp(average_salary_usd) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, average_salary_usd) END)) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'productivity_index' AS feature, 5 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, productivity_index) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, productivity_index) END), abs(CASE WHEN stddev_samp(employment_rate_pct) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, productivity_index) END), abs(CASE WHEN stddev_samp(average_salary_usd) FILTER (WHERE productivity_index IS NOT NULL) > 0 AND stddev_samp(productivity_index) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, productivity_index) END)) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'reskilling_investment_musd' AS feature, 6 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, reskilling_investment_musd) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, reskilling_investment_musd) END), abs(CASE WHEN stddev_samp(employment_rate_pct) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, reskilling_investment_musd) END), abs(CASE WHEN stddev_samp(average_salary_usd) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, reskilling_investment_musd) END), abs(CASE WHEN stddev_samp(productivity_index) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 AND stddev_samp(reskilling_investment_musd) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, reskilling_investment_musd) END)) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'ai_policy_index' AS feature, 7 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, ai_policy_index) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, ai_policy_index) END), abs(CASE WHEN stddev_samp(employment_rate_pct) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, ai_policy_index) END), abs(CASE WHEN stddev_samp(average_salary_usd) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, ai_policy_index) END), abs(CASE WHEN stddev_samp(productivity_index) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, ai_policy_index) END), abs(CASE WHEN stddev_samp(reskilling_investment_musd) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 AND stddev_samp(ai_policy_index) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, ai_policy_index) END)) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'job_displacement_m' AS feature, 8 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, job_displacement_m) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, job_displacement_m) END), abs(CASE WHEN stddev_samp(employment_rate_pct) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, job_displacement_m) END), abs(CASE WHEN stddev_samp(average_salary_usd) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, job_displacement_m) END), abs(CASE WHEN stddev_samp(productivity_index) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, job_displacement_m) END), abs(CASE WHEN stddev_samp(reskilling_investment_musd) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, job_displacement_m) END), abs(CASE WHEN stddev_samp(ai_policy_index) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 AND stddev_samp(job_displacement_m) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 THEN corr(ai_policy_index, job_displacement_m) END)) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'job_creation_m' AS feature, 9 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, job_creation_m) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, job_creation_m) END), abs(CASE WHEN stddev_samp(employment_rate_pct) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, job_creation_m) END), abs(CASE WHEN stddev_samp(average_salary_usd) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, job_creation_m) END), abs(CASE WHEN stddev_samp(productivity_index) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, job_creation_m) END), abs(CASE WHEN stddev_samp(reskilling_investment_musd) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, job_creation_m) END), abs(CASE WHEN stddev_samp(ai_policy_index) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 THEN corr(ai_policy_index, job_creation_m) END), abs(CASE WHEN stddev_samp(job_displacement_m) FILTER (WHERE job_creation_m IS NOT NULL) > 0 AND stddev_samp(job_creation_m) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 THEN corr(job_displacement_m, job_creation_m) END)) AS max_abs_corr FROM workforce_panel
UNION ALL
SELECT 'ai_readiness_score' AS feature, 10 AS position, greatest(abs(CASE WHEN stddev_samp(ai_investment_busd) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE ai_investment_busd IS NOT NULL) > 0 THEN corr(ai_investment_busd, ai_readiness_score) END), abs(CASE WHEN stddev_samp(automation_rate_pct) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE automation_rate_pct IS NOT NULL) > 0 THEN corr(automation_rate_pct, ai_readiness_score) END), abs(CASE WHEN stddev_samp(employment_rate_pct) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE employment_rate_pct IS NOT NULL) > 0 THEN corr(employment_rate_pct, ai_readiness_score) END), abs(CASE WHEN stddev_samp(average_salary_usd) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE average_salary_usd IS NOT NULL) > 0 THEN corr(average_salary_usd, ai_readiness_score) END), abs(CASE WHEN stddev_samp(productivity_index) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE productivity_index IS NOT NULL) > 0 THEN corr(productivity_index, ai_readiness_score) END), abs(CASE WHEN stddev_samp(reskilling_investment_musd) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE reskilling_investment_musd IS NOT NULL) > 0 THEN corr(reskilling_investment_musd, ai_readiness_score) END), abs(CASE WHEN stddev_samp(ai_policy_index) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE ai_policy_index IS NOT NULL) > 0 THEN corr(ai_policy_index, ai_readiness_score) END), abs(CASE WHEN stddev_samp(job_displacement_m) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE job_displacement_m IS NOT NULL) > 0 THEN corr(job_displacement_m, ai_readiness_score) END), abs(CASE WHEN stddev_samp(job_creation_m) FILTER (WHERE ai_readiness_score IS NOT NULL) > 0 AND stddev_samp(ai_readiness_score) FILTER (WHERE job_creation_m IS NOT NULL) > 0 THEN corr(job_creation_m, ai_readiness_score) END)) AS max_abs_corr FROM workforce_panel
)
