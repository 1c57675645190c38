-- The current version of each machine.
SELECT * FROM dim_machine
WHERE is_current
QUALIFY machine_key = max(machine_key) OVER (PARTITION BY machine_id)
