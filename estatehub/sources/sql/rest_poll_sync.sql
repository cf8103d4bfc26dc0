WITH folded AS (
    -- Rebuilt under lower-cased names; of repeated names, DuckDB reads the first.
    SELECT
        run_no, response_id, place,
        ('{' || coalesce(array_to_string([
            to_json(lower(k)) || ':' || json_extract(item, '/' || k) FOR k IN json_keys(item)
        ], ','), '') || '}')::JSON AS item
    FROM readable_pages, unnest(as_list(doc, '$')) WITH ORDINALITY AS listed(item, place)
    WHERE endpoint = 'service_agreements' AND json_type(item) = 'OBJECT'
),
loadable AS (
    SELECT
        *,
        as_text(item, '$.byggid') AS byggid,
        TRY_CAST(trunc(as_number(item, '$.id')) AS BIGINT) AS id
    FROM folded
    WHERE id IS NOT NULL OR as_json(item, '$.id') IS NULL
)
SELECT
    concat(byggid, '_', id) AS record_id,
    byggid, id,
    as_text(item, '$.navn') AS navn,
    as_text(item, '$.firma') AS firma,
    as_text(item, '$.pris') AS pris,
    as_time(item, '$.startdato') AS startdato,
    as_time(item, '$.utlopsdato') AS utlopsdato,
    run_no
FROM loadable
QUALIFY run_no = max(run_no) OVER ()
    AND row_number() OVER (PARTITION BY run_no, record_id ORDER BY response_id DESC, place DESC) = 1
