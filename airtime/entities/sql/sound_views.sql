-- The views in sound records.
SELECT * FROM typed_lines WHERE sequence_number IS NOT NULL AND flaw IS NULL
