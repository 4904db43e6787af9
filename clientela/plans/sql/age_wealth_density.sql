SELECT fecha_corte, CAST(floor(edad / 5) * 5 AS DOUBLE) AS edad_desde, CAST(floor(log10(totalpasta)) AS INTEGER) AS potencia,
  count(*) AS clientes
FROM enriched WHERE totalpasta > 0 AND edad IS NOT NULL GROUP BY ALL
