-- Every line of the four history tables, without its cells.
SELECT 'Product_History' AS category, feed_id, source_file FROM product_history
UNION ALL SELECT 'Cleaning_History', feed_id, source_file FROM cleaning_history
UNION ALL SELECT 'Rinse_History', feed_id, source_file FROM rinse_history
UNION ALL SELECT 'Info_Message_History', feed_id, source_file FROM message_history
