SELECT e.archivo, e.fecha_corte, e.recibido_en, e.version,
  CAST(floor((epoch_us(e.recibido_en) - epoch_us(CAST(e.fecha_corte AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS retraso_dias,
  floor((epoch_us(e.recibido_en) - epoch_us(CAST(e.fecha_corte AS TIMESTAMP))) / 86400000000.0) > 31 AS tardio,
  EXISTS (SELECT 1 FROM entregas x WHERE x.fecha_corte > e.fecha_corte AND x.recibido_en < e.recibido_en) AS fuera_de_orden,
  coalesce((SELECT count(DISTINCT fila) FROM cartera c WHERE c.archivo = e.archivo), 0) AS filas
FROM entregas e
