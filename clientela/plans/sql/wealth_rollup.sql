, rollup_rows AS (SELECT e.fecha_corte, o.zona, e.oficina, e.totalpasta FROM enriched e LEFT JOIN oficinas o ON e.oficina = o.oficina)
SELECT fecha_corte, 'oficina' AS nivel, zona, oficina, count(*) AS clientes, sum(totalpasta) AS pasta_total, avg(totalpasta) AS pasta_media
FROM rollup_rows GROUP BY fecha_corte, zona, oficina
UNION ALL
SELECT fecha_corte, 'zona', zona, NULL::BIGINT, count(*), sum(totalpasta), avg(totalpasta) FROM rollup_rows GROUP BY fecha_corte, zona
UNION ALL
SELECT fecha_corte, 'total', NULL::VARCHAR, NULL::BIGINT, count(*), sum(totalpasta), avg(totalpasta) FROM rollup_rows GROUP BY fecha_corte
