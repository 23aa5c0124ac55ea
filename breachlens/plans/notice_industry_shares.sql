-- Per year, share of state notices in each industry type.
WITH r AS (
  SELECT *, regexp_replace(year, '^\s+|\s+$', '', 'g') AS yt FROM state_notices
), y AS (
  SELECT *, CAST(yt AS INTEGER) AS y FROM r WHERE regexp_full_match(yt, '\d+')
)
SELECT y AS year, count(*) AS n_notices,
       count(*) FILTER (WHERE industry_type = 'Finance') / count(*) AS share_finance,
       count(*) FILTER (WHERE industry_type = 'Health') / count(*) AS share_health,
       count(*) FILTER (WHERE industry_type = 'Business') / count(*) AS share_business,
       count(*) FILTER (WHERE industry_type = 'Education') / count(*) AS share_education,
       count(*) FILTER (WHERE industry_type = 'Non-Profit/Charity') / count(*) AS share_nonprofit,
       count(*) FILTER (WHERE industry_type = 'Government') / count(*) AS share_government,
       count(*) FILTER (WHERE industry_type = 'Retail') / count(*) AS share_retail
FROM y WHERE y BETWEEN 2016 AND 2026 GROUP BY y
