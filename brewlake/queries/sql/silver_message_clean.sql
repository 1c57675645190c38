SELECT * EXCLUDE (origin, category) FROM message_rows WHERE origin = 'history'
