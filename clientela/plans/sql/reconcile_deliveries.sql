SELECT coalesce(e.archivo, l.archivo) AS archivo,
  coalesce(e.fecha_corte, l.corte) AS fecha_corte, coalesce(e.recibido_en, l.recibido) AS recibido_en,
  e.filas_declaradas, coalesce(l.cargadas, 0) AS filas_cargadas,
  CASE WHEN e.archivo IS NOT NULL THEN coalesce(l.cargadas, 0) - e.filas_declaradas END AS diferencia,
  CASE WHEN e.archivo IS NULL THEN 'no_registrado' WHEN l.archivo IS NULL THEN 'no_cargado'
       WHEN l.cargadas <> e.filas_declaradas THEN 'descuadre' ELSE 'ok' END AS estado
FROM entregas e FULL OUTER JOIN (
  SELECT archivo, count(DISTINCT fila) AS cargadas, min(fecha_corte) AS corte, min(recibido_en) AS recibido FROM cartera GROUP BY 1) l
ON e.archivo = l.archivo
