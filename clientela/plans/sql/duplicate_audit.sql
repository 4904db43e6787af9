SELECT t.fecha_corte, t.filas_brutas, t.filas_en_blanco,
  t.filas_brutas - d.pares AS filas_repetidas,
  d.pares_con_id - coalesce(f.pares_archivo, 0) AS repetidos_en_archivo,
  coalesce(r.reenviados, 0) AS clientes_reenviados,
  coalesce(b.n, 0) AS filas_consolidadas
FROM (SELECT fecha_corte, count(*) AS filas_brutas, CAST(count_if(id_cliente IS NULL) AS BIGINT) AS filas_en_blanco FROM cartera GROUP BY 1) t
JOIN (SELECT fecha_corte, count(*) AS pares, count(id_cliente) AS pares_con_id
      FROM (SELECT DISTINCT ON (archivo, fila) fecha_corte, archivo, fila, id_cliente FROM cartera) GROUP BY 1) d USING (fecha_corte)
LEFT JOIN (SELECT fecha_corte, count(*) AS pares_archivo
      FROM (SELECT DISTINCT fecha_corte, archivo, id_cliente FROM cartera WHERE id_cliente IS NOT NULL) GROUP BY 1) f USING (fecha_corte)
LEFT JOIN (SELECT fecha_corte, count(*) AS reenviados FROM (
      SELECT fecha_corte, id_cliente FROM cartera WHERE id_cliente IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT archivo) >= 2) GROUP BY 1) r USING (fecha_corte)
LEFT JOIN (SELECT fecha_corte, count(*) AS n FROM consolidated GROUP BY 1) b USING (fecha_corte)
