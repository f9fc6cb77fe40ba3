WITH RECURSIVE links AS (
    SELECT unnest([channel_a, channel_b]) AS here, unnest([channel_b, channel_a]) AS there
    FROM channel_pairs
    WHERE shared_viewers >= 3
      AND 100 * shared_viewers >= 15 * (viewers_a + viewers_b - shared_viewers)),
reach AS (
    SELECT channel_id, channel_id AS here FROM viewership_logs WHERE channel_id IS NOT NULL
    UNION
    SELECT channel_id, there FROM reach JOIN links USING (here))
SELECT channel_id, min(here) AS group_id, count(*) OVER (PARTITION BY min(here)) AS group_size
FROM reach
GROUP BY channel_id
