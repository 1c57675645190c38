SELECT category, array_to_string(o.header, ';') AS header, count(*) AS files,
    count(DISTINCT feed_id) AS feeds,
    array_to_string([n FOR n IN required IF n NOT IN o.header], ',') AS missing_required,
    array_to_string([n FOR n IN names IF n NOT IN o.header AND n NOT IN required], ',')
        AS missing_optional,
    coalesce(array_to_string([n FOR n IN o.header IF n NOT IN names], ','), '') AS extra,
    list_has_all(o.header, required) AS usable
FROM opened_share_files o
WHERE o.header IS NOT NULL
GROUP BY category, o.header, names, required
