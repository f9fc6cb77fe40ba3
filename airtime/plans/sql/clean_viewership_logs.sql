SELECT * REPLACE (
    coalesce([v FOR v IN ['Entertainment', 'News', 'Sports', 'Kids', 'Music', 'Movies']
                IF lower(v) = lower(trim(genre, ' '))][1],
             nullif(trim(genre, ' '), '')) AS genre,
    coalesce([v FOR v IN ['North', 'South', 'East', 'West', 'Central', 'Northeast', 'Pan-India']
                IF lower(v) = lower(trim(region, ' '))][1],
             nullif(trim(region, ' '), '')) AS region,
    coalesce([v FOR v IN ['Free', 'Basic', 'Premium']
                IF lower(v) = lower(trim(subscription_type, ' '))][1],
             nullif(trim(subscription_type, ' '), '')) AS subscription_type,
    coalesce([v FOR v IN ['Mobile', 'Tablet', 'Smart TV', 'Laptop']
                IF lower(v) = lower(trim(device, ' '))][1],
             nullif(trim(device, ' '), '')) AS device,
    coalesce([v FOR v IN ['Android', 'iOS', 'Web', 'FireTV', 'Roku']
                IF lower(v) = lower(trim(platform, ' '))][1],
             nullif(trim(platform, ' '), '')) AS platform,
    if(duration_minutes BETWEEN 1 AND 180, duration_minutes, NULL) AS duration_minutes,
    if(ads_watched BETWEEN 0 AND 5, ads_watched, NULL) AS ads_watched,
    if(engagement_score BETWEEN 0.2 AND 1, engagement_score, NULL) AS engagement_score,
    if(buffer_count BETWEEN 0 AND 3, buffer_count, NULL) AS buffer_count,
    if(completion_percentage BETWEEN 20 AND 100, completion_percentage, NULL)
        AS completion_percentage),
    timestamp::DATE AS view_date
FROM (SELECT DISTINCT * FROM viewership_logs)
