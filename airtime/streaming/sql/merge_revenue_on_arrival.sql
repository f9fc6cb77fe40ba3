SELECT channel_id, channel_name, date, ad_revenue, delivery_id FROM latest_lines
