SELECT * EXCLUDE (dt_sistema) FROM $typed_deliveries
