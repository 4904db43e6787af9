SELECT fecha_corte, count(*) AS clientes, sum(totalpasta) AS pasta_total, avg(totalpasta) AS pasta_media,
  median(totalpasta) AS pasta_mediana, median(renta_final) AS renta_mediana, sum(gastos_tot) AS gasto_total,
  CAST(count_if(tiene_inversion = 1) AS BIGINT) AS inversores, count_if(tiene_inversion = 1) / count(*) AS tasa_inversion,
  CAST(count_if(segmento_edad = 'Joven (<=30)') AS BIGINT) AS jovenes,
  CAST(count_if(segmento_edad = 'Joven (<=30)' AND tiene_inversion = 1) AS BIGINT) AS jovenes_inversores,
  CAST(count_if(nivel_categoria = 'Black') AS BIGINT) AS black
FROM enriched GROUP BY 1
