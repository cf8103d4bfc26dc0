SELECT * EXCLUDE (interests)
    REPLACE (coalesce(full_name, first_name || ' ' || last_name) AS full_name)
FROM pushed_users
