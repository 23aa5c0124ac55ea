-- Per year: exploit counts, loss totals and maxima, distinct protocols, chains and attack types.
SELECT year, count(*) AS n_exploits, coalesce(sum(loss_usd_approx), 0.0) AS total_loss,
       ln(1 + coalesce(sum(loss_usd_approx), 0.0)) AS log_total_loss,
       coalesce(avg(loss_usd_approx), 0.0) AS mean_loss,
       coalesce(ln(1 + max(loss_usd_approx)), 0.0) AS log_max_loss,
       count(DISTINCT protocol) AS n_protocols, count(DISTINCT chain) AS n_chains,
       count(DISTINCT attack_type) AS n_attack_types,
       count(*) FILTER (WHERE loss_usd_approx > 1000000) AS n_large
FROM defi_exploits WHERE year BETWEEN 2004 AND 2026 GROUP BY year
