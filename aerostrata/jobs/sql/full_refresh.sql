WITH voos_silver AS $load_silver_table
SELECT * FROM $carrier_quarter_mart
