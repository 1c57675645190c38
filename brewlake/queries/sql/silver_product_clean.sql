SELECT * EXCLUDE (origin, category) FROM product_rows WHERE origin = 'history'
