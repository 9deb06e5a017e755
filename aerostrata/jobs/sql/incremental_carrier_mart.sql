WITH extended AS (
    SELECT * FROM voos_silver
    UNION ALL SELECT * FROM $load_silver_table ANTI JOIN voos_silver USING (id_basica)
)
SELECT * FROM (WITH voos_silver AS (SELECT * FROM extended) SELECT * FROM $carrier_quarter_mart)
