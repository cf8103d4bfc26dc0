SELECT
    record_id AS unique_id, byggid, navn, firma,
    IF(regexp_full_match(pris, ' *-?[0-9]+([.,][0-9]+)? *'),
       TRY_CAST(replace(pris, ',', '.') AS DECIMAL(18, 2)), NULL) AS price,
    startdato AT TIME ZONE 'UTC' AS starts,
    utlopsdato AT TIME ZONE 'UTC' AS ends
FROM rest_poll_sync WHERE byggid IS NOT NULL AND id IS NOT NULL
