SELECT fecha_corte, segmento_edad, nivel_categoria, count(*) AS clientes,
  CAST(count_if(tiene_inversion = 1) AS BIGINT) AS inversores, sum(totalpasta) AS pasta_total,
  sum(gastos_tot) AS gasto_total, avg(gastos_tot) AS gasto_medio
FROM enriched GROUP BY ALL
