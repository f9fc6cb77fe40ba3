SELECT channel_id, date, if(b.date IS NULL, 'insert', 'update') AS action, lines,
       b.ad_revenue AS old_revenue, l.ad_revenue AS new_revenue,
       b.date IS NULL OR b.channel_name IS DISTINCT FROM l.channel_name
           OR b.ad_revenue IS DISTINCT FROM l.ad_revenue AS changed
FROM latest_lines AS l LEFT JOIN booked AS b USING (channel_id, date)
