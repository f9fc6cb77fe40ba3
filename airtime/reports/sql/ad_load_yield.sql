SELECT *, mean_completion / nullif(max(mean_completion) FILTER (ads_watched = 0) OVER (
              PARTITION BY genre, subscription_type), 0) AS completion_ratio
FROM (SELECT genre, subscription_type, ads_watched, count(*) AS views,
             avg(ad_revenue) AS revenue_per_view,
             avg(ad_revenue) / nullif(ads_watched, 0) AS revenue_per_ad,
             avg(completion_percentage) AS mean_completion
      FROM viewership_logs
      WHERE ads_watched BETWEEN 0 AND 5
      GROUP BY genre, subscription_type, ads_watched)
