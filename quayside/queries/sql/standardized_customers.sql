SELECT * EXCLUDE (landed_on) FROM standard_customers
