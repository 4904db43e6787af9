SELECT fecha_corte, renta_final IS NULL AS sin_renta, count(*) AS clientes,
  avg(CASE WHEN edad > 0 THEN edad END) AS edad_media, avg(sio_vinculacion) AS vinculacion_media
FROM consolidated GROUP BY ALL
