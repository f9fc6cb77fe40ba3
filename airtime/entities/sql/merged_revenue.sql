-- The export with all deliveries merged in.
SELECT channel_id, channel_name, date, ad_revenue FROM latest_lines
UNION ALL
SELECT channel_id, channel_name, date, ad_revenue
FROM booked ANTI JOIN latest_lines USING (channel_id, date)
