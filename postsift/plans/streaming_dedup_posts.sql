SELECT payload_hash, min(status_id) AS status_id, min(emitted_at) AS first_emitted_at, count(*) AS landings
FROM export_rows GROUP BY payload_hash
