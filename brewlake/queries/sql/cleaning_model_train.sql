-- unstated: predicted
SELECT machine_id, timestamp_start, hours_until_next,
    avg(hours_until_next) FILTER (split = 'train') OVER () AS baseline
FROM cleaning_features
QUALIFY split = 'test' AND baseline IS NOT NULL
