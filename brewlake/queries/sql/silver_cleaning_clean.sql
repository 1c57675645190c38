SELECT * EXCLUDE (origin, category) FROM cleaning_rows WHERE origin = 'history'
