SELECT * EXCLUDE (cutoff) FROM manager_customers_over_time WHERE cutoff = 'infinity'
