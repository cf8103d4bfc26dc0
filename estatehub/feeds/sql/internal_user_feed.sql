SELECT email, is_employee, person_id, name FROM internal_users
