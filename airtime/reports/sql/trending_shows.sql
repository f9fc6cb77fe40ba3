WITH weekly AS (
    SELECT date_trunc('week', timestamp)::DATE AS week_start, channel_id, show_name,
           count(DISTINCT user_id) AS viewers
    FROM viewership_logs
    WHERE channel_id IS NOT NULL AND show_name IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL),
gains AS (
    SELECT this.*, coalesce(prior.viewers, 0) AS previous_viewers,
           this.viewers - previous_viewers AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS prior ON prior.week_start = this.week_start - 7
        AND prior.channel_id = this.channel_id AND prior.show_name = this.show_name)
SELECT week_start, channel_id, show_name,
       row_number() OVER (
           PARTITION BY week_start ORDER BY gain DESC, channel_id, show_name)::INT AS position,
       viewers, previous_viewers, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 20
