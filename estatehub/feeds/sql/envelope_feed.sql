SELECT * EXCLUDE (seq, received_at, is_deleted) FROM envelope_versions
QUALIFY seq = max(seq) OVER (PARTITION BY envelope_id) AND NOT is_deleted
