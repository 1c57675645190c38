SELECT * EXCLUDE (origin, category) FROM rinse_rows WHERE origin = 'history'
