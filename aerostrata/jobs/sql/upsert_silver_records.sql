WITH changes AS (SELECT * EXCLUDE (dt_sistema, deliveries) FROM $latest_record_versions)
SELECT *, 'kept' AS action FROM voos_silver ANTI JOIN changes USING (id_basica)
UNION ALL SELECT *, 'replaced' FROM changes SEMI JOIN voos_silver USING (id_basica)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN voos_silver USING (id_basica)
