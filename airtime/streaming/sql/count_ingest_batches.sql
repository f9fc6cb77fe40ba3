SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS batch_start, count(*) AS record_count,
       sum(octet_length(data))::BIGINT AS payload_bytes
FROM viewership_records
GROUP BY ALL
