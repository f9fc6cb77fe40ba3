-- Every CSV line of the records and uploads, with its fields; those of a broken line are null.
WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                          lambda line: line <> '') AS lines
    FROM landing_files),
texts AS (
    SELECT sequence_number, arrived_at, octet_length(data) AS payload_bytes,
           try(decode(data)) AS line
    FROM viewership_records
    UNION ALL BY NAME
    SELECT file_id, folder, landed_at, generate_subscripts(lines, 1) AS position,
           unnest(lines) AS line
    FROM files)
SELECT *,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"\r\n]|"")*"|[^,"\r\n]*))+') THEN
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
       END AS fields
FROM texts
