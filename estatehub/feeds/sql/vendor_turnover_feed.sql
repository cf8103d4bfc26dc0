SELECT
    vendor_id, contact_id,
    round(coalesce(as_number(doc, '$.omsetning_belop_i_aar'), 0))::BIGINT AS turnover_this_year,
    round(coalesce(as_number(doc, '$.omsetning_belop_i_fjor'), 0))::BIGINT AS turnover_last_year,
    auditor, blocked, in_liquidation, intra_group,
    engangsleverandor = 'ja' AS one_off
FROM vendor_assessment
JOIN erp_vendors USING (vendor_id)
JOIN polled_records ON entity = 'vendor_turnover' AND record_id = vendor_id
