, cuts AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS corte_anterior FROM (SELECT DISTINCT fecha_corte FROM enriched))
SELECT c.fecha_corte, p.nivel_categoria AS nivel_anterior, c.nivel_categoria AS nivel_actual, count(*) AS clientes,
  coalesce(list_position(['Bronce', 'Plata', 'Oro', 'Platino', 'Black'], c.nivel_categoria)
         > list_position(['Bronce', 'Plata', 'Oro', 'Platino', 'Black'], p.nivel_categoria), false) AS sube,
  coalesce(list_position(['Bronce', 'Plata', 'Oro', 'Platino', 'Black'], c.nivel_categoria)
         < list_position(['Bronce', 'Plata', 'Oro', 'Platino', 'Black'], p.nivel_categoria), false) AS baja
FROM enriched c JOIN cuts USING (fecha_corte)
JOIN enriched p ON p.fecha_corte = cuts.corte_anterior AND p.id_cliente = c.id_cliente
GROUP BY 1, 2, 3
