-- Missing values per column of the event database.
WITH c AS (
  SELECT count(*) AS n_rows,
         count(*) - count(incident_id) AS incident_id, count(*) - count(year) AS year,
         count(*) - count(event_date) AS event_date, count(*) - count(organization) AS organization,
         count(*) - count(industry) AS industry, count(*) - count(event_type) AS event_type,
         count(*) - count(event_subtype) AS event_subtype, count(*) - count(actor_type) AS actor_type,
         count(*) - count(motive) AS motive, count(*) - count(description) AS description,
         count(*) - count(original_method) AS original_method, count(*) - count(magnitude) AS magnitude,
         count(*) - count(country) AS country, count(*) - count(ingested_at) AS ingested_at
  FROM cyber_incidents
)
SELECT column_name, n_rows, n_null, n_null / n_rows AS null_rate
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null)
