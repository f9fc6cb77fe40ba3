SELECT partition_key, payload, strlen(payload) AS payload_bytes
FROM (SELECT coalesce(fields[1], 'default') AS partition_key,
             trim(array_to_string(list_transform(fields, lambda f: coalesce(
                      if(regexp_matches(f, '[,"]'), '"' || replace(f, '"', '""') || '"', f), '')),
                  ','), ' ' || chr(9)) AS payload
      FROM wire_lines
      WHERE folder = 'viewership_logs' AND position > 1 AND fields IS NOT NULL)
