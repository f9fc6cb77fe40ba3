SELECT channel_id, least(ads, 20)::INT AS frequency, count(*) AS viewers,
       sum(ads)::BIGINT AS impressions,
       (sum(count(*)) OVER (PARTITION BY channel_id ORDER BY frequency DESC))::BIGINT
           AS viewers_at_least
FROM (SELECT channel_id, user_id, sum(ads_watched) AS ads
      FROM viewership_logs
      WHERE channel_id IS NOT NULL AND user_id IS NOT NULL AND ads_watched > 0
      GROUP BY ALL)
GROUP BY channel_id, frequency
