SELECT r.fecha_corte, r.filas_brutas, r.ids_no_nulos,
  coalesce(b.n, 0) AS clientes_consolidados, coalesce(b.centinela, 0) AS centinela,
  coalesce(b.n, 0) - coalesce(b.centinela, 0) AS clientes_limpios
FROM (SELECT fecha_corte, count(*) AS filas_brutas, count(id_cliente) AS ids_no_nulos FROM cartera GROUP BY 1) r
LEFT JOIN (SELECT fecha_corte, count(*) AS n, CAST(count_if(antig = 9999) AS BIGINT) AS centinela FROM consolidated GROUP BY 1) b
USING (fecha_corte)
