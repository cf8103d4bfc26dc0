SELECT code, as_text(doc, '$.region') AS region FROM listed_codes WHERE list_name = 'company'
