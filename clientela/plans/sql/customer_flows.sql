, cuts AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS corte_anterior FROM (SELECT DISTINCT fecha_corte FROM consolidated)),
sizes AS (SELECT fecha_corte, count(*) AS clientes FROM consolidated GROUP BY 1),
kept AS (SELECT c.fecha_corte, count(*) AS n FROM consolidated c JOIN cuts USING (fecha_corte)
         JOIN consolidated p ON p.fecha_corte = cuts.corte_anterior AND p.id_cliente = c.id_cliente GROUP BY 1)
SELECT s.fecha_corte, s.clientes,
  CASE WHEN cuts.corte_anterior IS NOT NULL THEN s.clientes - coalesce(k.n, 0) END AS altas,
  CASE WHEN cuts.corte_anterior IS NOT NULL THEN ps.clientes - coalesce(k.n, 0) END AS bajas,
  CASE WHEN cuts.corte_anterior IS NOT NULL THEN coalesce(k.n, 0) END AS permanecen
FROM sizes s JOIN cuts USING (fecha_corte) LEFT JOIN sizes ps ON ps.fecha_corte = cuts.corte_anterior
LEFT JOIN kept k ON k.fecha_corte = s.fecha_corte
