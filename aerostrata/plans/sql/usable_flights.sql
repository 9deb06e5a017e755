SELECT *
FROM voos_silver
WHERE id_basica IS NOT NULL AND id_empresa IS NOT NULL AND dt_referencia IS NOT NULL
