WITH postings AS (
    SELECT
        *,
        as_text(doc, '$.prosjekt_id') AS prosjekt_id,
        as_text(doc, '$.konto_id') AS konto_id,
        as_text(doc, '$.bygg_avdeling_id') AS department,
        as_text(doc, '$.kontnadsted_id') AS cost_centre,
        as_time(doc, '$.budsjettdato') AS planned,
        as_number(doc, '$.belop_firmavaluta') AS amount,
        concat(prosjekt_id, '-', konto_id, '-', department, '-', cost_centre, '-', planned::DATE)
            AS budget_id
    FROM polled_records WHERE entity IN ('voucher', 'budget')
)
SELECT
    entity AS feed, record_id AS id, prosjekt_id, konto_id,
    as_time(doc, '$.bilagsdato') AS booked_at, amount
FROM postings WHERE entity = 'voucher'
UNION ALL
SELECT entity, budget_id, prosjekt_id, konto_id, planned, amount
FROM postings
WHERE entity = 'budget' AND prosjekt_id != '' AND konto_id NOT IN ('', '-') AND department != ''
    AND planned IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY budget_id ORDER BY planned DESC, record_id) = 1
