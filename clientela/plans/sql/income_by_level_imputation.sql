, income_rows AS (SELECT fecha_corte, id_cliente, nivren, renta_final FROM consolidated WHERE antig IS DISTINCT FROM 9999)
SELECT r.fecha_corte, r.id_cliente, r.nivren, r.renta_final,
  coalesce(r.renta_final, l.m, c.m) AS renta_imputada, CAST(r.renta_final IS NULL AS INTEGER) AS renta_sin_dato
FROM income_rows r
LEFT JOIN (SELECT fecha_corte, nivren, median(renta_final) AS m FROM income_rows GROUP BY ALL) l
  ON r.fecha_corte = l.fecha_corte AND r.nivren IS NOT DISTINCT FROM l.nivren
LEFT JOIN (SELECT fecha_corte, median(renta_final) AS m FROM income_rows GROUP BY ALL) c ON r.fecha_corte = c.fecha_corte
