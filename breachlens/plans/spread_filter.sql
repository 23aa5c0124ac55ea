-- Sample standard deviation of each workforce measure; kept above 0.10.
SELECT feature, std, coalesce(std > 0.10, false) AS kept FROM (
SELECT 'ai_investment_busd' AS feature, stddev_samp(ai_investment_busd) AS std FROM workforce_panel UNION ALL
SELECT 'automation_rate_pct' AS feature, stddev_samp(automation_rate_pct) AS std FROM workforce_panel UNION ALL
SELECT 'employment_rate_pct' AS feature, stddev_samp(employment_rate_pct) AS std FROM workforce_panel UNION ALL
SELECT 'average_salary_usd' AS feature, stddev_samp(average_salary_usd) AS std FROM workforce_panel UNION ALL
SELECT 'productivity_index' AS feature, stddev_samp(productivity_index) AS std FROM workforce_panel UNION ALL
SELECT 'reskilling_investment_musd' AS feature, stddev_samp(reskilling_investment_musd) AS std FROM workforce_panel UNION ALL
SELECT 'ai_policy_index' AS feature, stddev_samp(ai_policy_index) AS std FROM workforce_panel UNION ALL
SELECT 'job_displacement_m' AS feature, stddev_samp(job_displacement_m) AS std FROM workforce_panel UNION ALL
SELECT 'job_creation_m' AS feature, stddev_samp(job_creation_m) AS std FROM workforce_panel UNION ALL
SELECT 'ai_readiness_score' AS feature, stddev_samp(ai_readiness_score) AS std FROM workforce_panel
)
