SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY views) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY ad_revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (SELECT user_id, max(timestamp)::DATE AS last_date, count(*) AS views,
             coalesce(sum(TRY_CAST(ad_revenue::VARCHAR AS DECIMAL(18, 2))), 0) AS ad_revenue
      FROM viewership_logs
      WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
      GROUP BY ALL)
