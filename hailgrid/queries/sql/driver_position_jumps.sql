SELECT record_id, driver_id, previous_record_id, distance_m, elapsed_ms
FROM ping_steps
WHERE distance_m > 1000 AND distance_m > 60 * (elapsed_ms / 1000)
