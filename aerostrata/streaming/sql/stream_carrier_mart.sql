SELECT * FROM $carrier_quarter_mart
