-- Each contact's customer number, withheld from a department that has a main sibling.
SELECT
    contact_id,
    IF(department != ''
           AND bool_or(coalesce(department, '') = '') OVER (PARTITION BY c.kundenummer),
       NULL, c.kundenummer) AS kundenummer
FROM merged_customers c
