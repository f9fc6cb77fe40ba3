SELECT fields[9] AS region, count(*) AS views
FROM wire_lines
WHERE sequence_number IS NOT NULL
GROUP BY ALL
