-- The write-back's rows with the details that only its messages carry.
SELECT
    w.*,
    nullif(trim(as_text(vendor, '$.postnummer'), ' '), '') AS address_zipcode,
    nullif(trim(split_part(c.location, '"', 1), ' '), '') AS location,
    nullif(trim(c.comment, ' '), '') AS comment
FROM vendor_writeback_feed w
JOIN vendor_assessment a USING (vendor_id)
JOIN erp_vendors USING (vendor_id)
JOIN crm_vendor_contacts c ON c.contact_id = a.contact_id
