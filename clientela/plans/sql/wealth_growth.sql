, cuts AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS corte_anterior FROM (SELECT DISTINCT fecha_corte FROM enriched))
SELECT c.fecha_corte, c.segmento_edad, count(*) AS clientes, sum(c.totalpasta - p.totalpasta) AS variacion_total,
  avg(c.totalpasta - p.totalpasta) AS variacion_media,
  CAST(count_if(c.totalpasta - p.totalpasta > 0) AS BIGINT) AS crecen, CAST(count_if(c.totalpasta - p.totalpasta < 0) AS BIGINT) AS decrecen
FROM enriched c JOIN cuts USING (fecha_corte)
JOIN enriched p ON p.fecha_corte = cuts.corte_anterior AND p.id_cliente = c.id_cliente
WHERE c.totalpasta IS NOT NULL AND p.totalpasta IS NOT NULL
GROUP BY 1, 2
