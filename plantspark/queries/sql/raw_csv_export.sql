-- The export loses nothing.
SELECT * FROM maintenance_records
