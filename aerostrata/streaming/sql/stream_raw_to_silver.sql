SELECT * FROM $load_silver_table
