SELECT viewed.*, ad_revenue AS booked_revenue, ad_revenue / nullif(ads_watched, 0) AS booked_per_ad
FROM (SELECT channel_id, timestamp::DATE AS date, count(*) AS views,
             sum(ads_watched)::BIGINT AS ads_watched
      FROM sound_views
      GROUP BY ALL) AS viewed
JOIN latest_lines USING (channel_id, date)
