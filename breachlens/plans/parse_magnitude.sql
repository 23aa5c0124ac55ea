-- First number anywhere in the magnitude text times its unit word.
WITH m AS (
  SELECT incident_id, replace(lower(magnitude), ',', '') AS s FROM cyber_incidents
), p AS (
  SELECT incident_id,
         regexp_extract(s, '([\d.]+)\s*(m\b|million|b\b|billion|k\b|thousand)?', 1) AS num,
         regexp_extract(s, '([\d.]+)\s*(m\b|million|b\b|billion|k\b|thousand)?', 2) AS unit
  FROM m
)
SELECT incident_id,
       CASE WHEN regexp_full_match(num, '(\d+\.?\d*|\.\d+)') THEN CAST(num AS DOUBLE) *
            CASE WHEN unit IN ('m', 'million') THEN 1e6 WHEN unit IN ('b', 'billion') THEN 1e9
                 WHEN unit IN ('k', 'thousand') THEN 1e3 ELSE 1 END END AS magnitude_value
FROM p
