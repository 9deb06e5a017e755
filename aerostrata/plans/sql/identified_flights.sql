SELECT * FROM voos_raw WHERE id_basica IS NOT NULL AND id_empresa IS NOT NULL
