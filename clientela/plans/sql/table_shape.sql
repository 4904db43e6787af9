SELECT b.fecha_corte, b.n AS filas_b, 79 AS columnas_b, coalesce(e.n, 0) AS filas_enriquecidas, 86 AS columnas_enriquecidas
FROM (SELECT fecha_corte, count(*) AS n FROM consolidated GROUP BY 1) b
LEFT JOIN (SELECT fecha_corte, count(*) AS n FROM enriched GROUP BY 1) e USING (fecha_corte)
