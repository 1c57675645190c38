SELECT * FROM product_daily_counts
