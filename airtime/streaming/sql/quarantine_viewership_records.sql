SELECT sequence_number, flaw AS reason, if(flaw = 'bad_value', unreadable, NULL) AS bad_column,
       payload_bytes
FROM typed_lines
WHERE sequence_number IS NOT NULL AND flaw IS NOT NULL
