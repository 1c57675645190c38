SELECT * EXCLUDE (cleaning_count) FROM last_cleanings
