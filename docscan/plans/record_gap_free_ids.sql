-- Distinct record ids numbered from 0 in ascending order.
SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS id FROM (SELECT DISTINCT record_id FROM records)
