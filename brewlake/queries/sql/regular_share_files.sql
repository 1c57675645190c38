-- The share files that are named exactly by a time and a category.
SELECT share_files.* EXCLUDE (content), category, strict_time AS file_time
FROM share_files
JOIN file_times ON name = file_name
JOIN log_schemas ON file_name[20:] = '-' || category || '.dat'
WHERE strict_time IS NOT NULL
