SELECT
    vendor_id, contact_id, navn, organisasjonsnummer, aktiv, leverandorsperre, name_department,
    nullif(classification, '') AS classification
FROM erp_vendors LEFT JOIN crm_vendor_contacts ON vendor_number = vendor_id
