SELECT shard, sum(n)::BIGINT AS records, sum(size)::BIGINT AS payload_bytes,
       max(n) AS peak_records_per_second, max(size)::BIGINT AS peak_bytes_per_second,
       sum(n) / sum(sum(n)) OVER () AS share
FROM (SELECT ('0x' || md5(partition_key)[1])::INT AS shard, date_trunc('second', arrived_at),
             count(*) AS n, sum(octet_length(data)) AS size
      FROM viewership_records
      GROUP BY ALL)
GROUP BY shard
