SELECT
    contact_id, seq, updated, name_department, number,
    seq = max(seq) OVER (PARTITION BY contact_id) AS is_last_arrival
FROM pushed_contact_values
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY updated DESC, seq DESC) = 1
    AND NOT is_deleted
