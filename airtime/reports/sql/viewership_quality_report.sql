WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (coalesce(session_id, '') = '') AS missing_session,
           count(*) FILTER (timestamp IS NULL) AS missing_timestamp,
           count(*) FILTER (p.user_id IS NULL) AS unknown_user,
           count(*) FILTER (c.channel_id IS NULL) AS unknown_channel,
           count(*) FILTER (v.channel_name <> c.channel_name) AS channel_name_mismatch,
           count(*) FILTER (ads_watched = 0 AND ad_revenue <> 0) AS revenue_without_ads,
           count(*) FILTER (duration_minutes NOT BETWEEN 1 AND 180) AS bad_duration,
           count(*) FILTER (ads_watched NOT BETWEEN 0 AND 5) AS bad_ads,
           count(*) FILTER (engagement_score NOT BETWEEN 0.2 AND 1) AS bad_engagement,
           count(*) FILTER (buffer_count NOT BETWEEN 0 AND 3) AS bad_buffers,
           count(*) FILTER (completion_percentage NOT BETWEEN 20 AND 100) AS bad_completion,
           count(*) FILTER (v.region NOT IN (
               'North', 'South', 'East', 'West', 'Central', 'Northeast', 'Pan-India')) AS bad_region
    FROM viewership_logs AS v
    LEFT JOIN profiles AS p USING (user_id)
    LEFT JOIN channel_metadata AS c USING (channel_id))
SELECT rule, checked_rows, failed_rows
FROM counts UNPIVOT (failed_rows FOR rule IN (COLUMNS(* EXCLUDE checked_rows)))
