SELECT
    user_key, person_id, u.registered,
    basic_plane(u.first_name) AS first_name,
    basic_plane(u.last_name) AS last_name,
    bool_and(u.retired OR u.is_deleted) OVER (PARTITION BY user_key) AS is_deleted,
    concat(interest_names, ';', w.interests) ILIKE '%kundeportal%' AS has_portal_interest
FROM global_user u LEFT JOIN (SELECT * FROM pushed_users WHERE person_id > 0) w USING (person_id)
WHERE is_email(user_key)
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY u.retired OR u.is_deleted, person_id) = 1
