WITH sections AS (
    SELECT
        entity_key, doc,
        as_json(doc, '$.companyInformation') AS info,
        as_json(info, '$.registrationInformation.registrationDate') AS born,
        as_json(doc, '$.management.auditors.currentAuditors[0]') AS first_auditor,
        as_json(doc, '$.finance.financialStatements') AS statements
    FROM current_webhooks WHERE topic = 'bureau'
),
ratios AS (
    SELECT
        entity_key,
        coalesce(as_number(item, '$.equityAssetsRatio'), as_number(item, '$.egenkapitalandel'))
            AS equity_ratio
    FROM sections,
        unnest(as_list(statements, '$.keyFigures')) WITH ORDINALITY AS listed(item, place)
    WHERE equity_ratio IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_key ORDER BY as_integer(item, '$.closingPeriod.year') DESC, place
    ) = 1
)
SELECT
    entity_key AS bureau_key,
    coalesce(
        as_text(info, '$.identifiers.registrationNumber'),
        as_text(info, '$.identifiers.vatNumber'),
        as_text(doc, '$.identifikasjon.orgnr')
    ) AS orgnr,
    coalesce(as_text(info, '$.identifiers.dunsNumber'), as_text(doc, '$.identifikasjon.dunsnr'))
        AS duns,
    coalesce(as_text(info, '$.companyName.registeredName.name'), as_text(doc, '$.navnAdresse.navn'))
        AS name,
    coalesce(
        as_text(doc, '$.risk.creditRatings.currentCreditRating.code'),
        as_text(doc, '$.rating.rating1')
    ) AS rating,
    coalesce(
        TRY(make_date(
            IF(as_integer(born, '$.year') BETWEEN 1 AND 9999, as_integer(born, '$.year'), NULL),
            coalesce(as_integer(born, '$.month'), 1),
            coalesce(as_integer(born, '$.day'), 1)
        )),
        as_time(doc, '$.grunnfakta.registrertDato')::DATE
    ) AS registered,
    CASE WHEN as_flag(info, '$.generalCompanyData.registeredInVat')
              OR as_flag(info, '$.generalCompanyData.activeInVat') THEN 'ja'
         WHEN NOT as_flag(info, '$.generalCompanyData.registeredInVat') THEN 'nei' END AS vat,
    coalesce(as_text(first_auditor, '$.name'), as_text(first_auditor, '$.entity.name')) AS auditor,
    list_aggregate([
        as_text(r, '$.auditorsReservationDescription')
        FOR r IN as_list(statements, '$.auditorsReservations')
    ], 'string_agg', ', ') AS auditor_remarks,
    equity_ratio
FROM sections LEFT JOIN ratios USING (entity_key)
