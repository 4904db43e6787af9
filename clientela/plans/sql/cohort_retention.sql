, retention_rows AS (
  SELECT *, min(fecha_corte) OVER (PARTITION BY id_cliente) AS cohorte FROM enriched
),
retention_sizes AS (
  SELECT cohorte, count(*) AS iniciales FROM retention_rows WHERE fecha_corte = cohorte GROUP BY cohorte
)
SELECT s.cohorte, c.fecha_corte, s.iniciales, count(r.id_cliente) AS presentes,
  count(r.id_cliente) / s.iniciales AS retencion, sum(r.totalpasta) AS pasta_total,
  count(*) FILTER (WHERE r.tiene_inversion = 1) AS inversores
FROM retention_sizes s
JOIN (SELECT DISTINCT fecha_corte FROM enriched) c ON c.fecha_corte >= s.cohorte
LEFT JOIN retention_rows r ON r.cohorte = s.cohorte AND r.fecha_corte = c.fecha_corte
GROUP BY s.cohorte, c.fecha_corte, s.iniciales
