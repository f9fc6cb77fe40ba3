-- The upload lines that fit their file's good header. The header itself has position 1.
SELECT line.*, head.fields AS header
FROM wire_lines AS line
JOIN wire_lines AS head ON head.file_id = line.file_id AND head.position = 1
WHERE list_unique(head.fields) = len(head.fields) AND len(line.fields) = len(head.fields)
