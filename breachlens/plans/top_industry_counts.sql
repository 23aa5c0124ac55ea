-- Ten most frequent industry labels, ties by label.
SELECT industry, n, CAST(row_number() OVER (ORDER BY n DESC, industry) AS INTEGER) AS rank
FROM (SELECT industry, count(*) AS n FROM cyber_incidents WHERE industry IS NOT NULL GROUP BY industry)
ORDER BY n DESC, industry LIMIT 10
