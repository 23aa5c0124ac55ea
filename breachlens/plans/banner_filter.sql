-- Listings without banner rows or missing organisations, one row per listing id.
SELECT DISTINCT listing_id, source_id, organisation, year
FROM breach_listings
WHERE organisation IS NOT NULL AND NOT starts_with(organisation, 'visualisation')
