SELECT company_id, d.* EXCLUDE (unknown_class), user_defined_fields
FROM paged_poll_sync JOIN vendor_desired_state d ON vendor_id = organisation_id
QUALIFY count(*) OVER (PARTITION BY vendor_id) = 1
