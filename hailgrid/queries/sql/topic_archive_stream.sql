SELECT topic, record_day, count(*) AS records, count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(record_id) AS min_record_id, max(record_id) AS max_record_id
FROM all_records
GROUP BY ALL
