SELECT * FROM customers_over_time WHERE cutoff = 'infinity'
