SELECT e.fecha_corte, e.oficina, o.nombre, o.zona, o.tipo, e.clientes, e.pasta_total, e.pasta_mediana,
  e.inversores, e.cuota_black
FROM (SELECT fecha_corte, oficina, count(*) AS clientes, sum(totalpasta) AS pasta_total, median(totalpasta) AS pasta_mediana,
        CAST(count_if(coalesce(tiene_inversion = 1, false)) AS BIGINT) AS inversores, count_if(coalesce(nivel_categoria = 'Black', false)) / count(*) AS cuota_black
      FROM enriched GROUP BY 1, 2) e
LEFT JOIN oficinas o ON e.oficina = o.oficina
