-- Every cell of the four history tables.
SELECT 'Product_History' AS category, * FROM product_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (feed_id, source_file, line_no)))
UNION ALL SELECT 'Cleaning_History', * FROM cleaning_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (feed_id, source_file, line_no)))
UNION ALL SELECT 'Rinse_History', * FROM rinse_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (feed_id, source_file, line_no)))
UNION ALL SELECT 'Info_Message_History', * FROM message_history
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (feed_id, source_file, line_no)))
