SELECT category, count(*) AS total, count(*) FILTER (outcome = 'cleaned') AS cleaned,
    count(*) FILTER (outcome = 'skipped') AS skipped, total - cleaned - skipped AS errors
FROM silver_full_scan
GROUP BY category
