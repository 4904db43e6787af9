, branch_sizes AS (
  SELECT fecha_corte, oficina, count(*) AS clientes FROM consolidated GROUP BY fecha_corte, oficina
),
open_branches AS (
  SELECT c.fecha_corte, o.zona, o.oficina, o.nombre, coalesce(s.clientes, 0) AS clientes,
    row_number() OVER (PARTITION BY c.fecha_corte, o.zona ORDER BY coalesce(s.clientes, 0) DESC, o.oficina) AS puesto
  FROM (SELECT DISTINCT fecha_corte FROM consolidated) c
  JOIN oficinas o ON o.fecha_apertura <= c.fecha_corte AND (o.fecha_cierre IS NULL OR o.fecha_cierre > c.fecha_corte)
  LEFT JOIN branch_sizes s ON s.fecha_corte = c.fecha_corte AND s.oficina = o.oficina
)
SELECT b.fecha_corte, b.id_cliente, b.oficina, o.zona, n.oficina AS oficina_nueva, n.nombre AS nombre_nueva,
  n.clientes AS clientes_nueva
FROM consolidated b JOIN oficinas o ON b.oficina = o.oficina AND o.fecha_cierre <= b.fecha_corte
LEFT JOIN open_branches n ON n.fecha_corte = b.fecha_corte AND n.zona = o.zona AND n.puesto = 1
