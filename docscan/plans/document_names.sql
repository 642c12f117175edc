-- Specialty reduced to ASCII letters and digits, then record id and specialty code.
SELECT DISTINCT record_id,
       regexp_replace(medical_specialty, '[^A-Za-z0-9]', '', 'g') || '_' || CAST(record_id AS VARCHAR) || '_' || CAST(specialty_code AS VARCHAR) AS doc_name
FROM records
