-- The archived traffic readings that have a location and a value.
SELECT * FROM archived_traffic WHERE location IS NOT NULL AND value IS NOT NULL
