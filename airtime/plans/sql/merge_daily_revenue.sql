SELECT * FROM merged_revenue
