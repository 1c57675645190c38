-- Run after run until one has no hit. reached is the slot of the last hit so far.
WITH RECURSIVE runs AS (
    SELECT *, 0 AS run, 0::BIGINT AS reached FROM slot_patterns
    UNION ALL
    SELECT feed_id, category, start_time, pattern, run + 1,
        reached + length(
            regexp_extract(pattern[reached + 1:reached + 5000], '^\.{0,95}x(\.{0,23}x)*')
        ) AS further
    FROM runs
    WHERE further > reached
)
SELECT *, start_time + to_minutes(5 * reached) AS watermark_time FROM runs
