SELECT
    person_id || '-' || user_key AS id,
    person_id, contact_id,
    user_key AS email,
    coalesce(
        nullif(full_name, ''), nullif(trim(concat(first_name, ' ', last_name), ' '), ''), user_key
    ) AS name,
    kundenummer
FROM global_user LEFT JOIN primary_numbers USING (contact_id)
WHERE contact_id IS NOT NULL AND is_email(user_key)
