WITH both_parties AS (
    SELECT *, [
        CASE WHEN byggnummer LIKE 'D%' THEN party.stated
             WHEN status_kode != 2 OR leie_art_gruppe_n1 != 'Leie' OR lopende ILIKE 'ja' THEN NULL
             WHEN coalesce(party.notice, '') = '' THEN party.stated
             WHEN regexp_full_match(party.notice, '[0-9]{1,3}')
                 THEN gyldig_til - to_months(TRY_CAST(party.notice AS INT)) END
        FOR party IN [
            {notice: frist_oppsigelse_leietaker, stated: first_termination_leietaker},
            {notice: frist_oppsigelse_utleier, stated: first_termination_utleier}
        ]
    ] AS deadlines
    FROM lines_with_contract WHERE leie_kost_gruppe IS DISTINCT FROM 2
)
SELECT
    unik_id, contract_id, kundenummer,
    deadlines[1] AS tenant_deadline,
    deadlines[2] AS landlord_deadline
FROM both_parties
