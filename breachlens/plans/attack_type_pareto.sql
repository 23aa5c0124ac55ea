-- Attack types by frequency with cumulative share and the count needed for 80%.
WITH c AS (SELECT attack_type, count(*) AS n FROM defi_exploits WHERE attack_type IS NOT NULL GROUP BY attack_type),
r AS (
  SELECT attack_type, n, CAST(row_number() OVER (ORDER BY n DESC, attack_type) AS INTEGER) AS rank,
         sum(n) OVER (ORDER BY n DESC, attack_type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(n) OVER () AS cum_share
  FROM c
)
SELECT *, CAST(min(CASE WHEN cum_share >= 0.8 THEN rank END) OVER () AS INTEGER) AS n_for_80 FROM r
