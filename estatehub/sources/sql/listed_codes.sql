SELECT list_name, code, as_id(code) AS id, TRY_CAST(record AS JSON) AS doc FROM code_lists
