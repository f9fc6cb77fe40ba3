SELECT d.channel_id, d.date, d.ad_revenue,
       sum(e.ad_revenue) FILTER (e.date > d.date - 7) AS revenue_7d,
       (count(e.ad_revenue) FILTER (e.date > d.date - 7))::INT AS days_7d,
       sum(e.ad_revenue) FILTER (e.date >= date_trunc('month', d.date)) AS month_to_date,
       d.ad_revenue / nullif(max(e.ad_revenue) FILTER (e.date = d.date - 7), 0) AS week_ratio
FROM booked AS d JOIN booked AS e ON e.channel_id = d.channel_id AND e.date <= d.date
GROUP BY d.channel_id, d.date, d.ad_revenue
