SELECT e.fecha_corte, e.oficina, CAST(e.posicion AS INTEGER) AS posicion, o.nombre, o.zona, e.id_cliente,
  e.nivel_categoria, e.siguiente_categoria, e.totalpasta, e.gap_a_siguiente_categoria
FROM (SELECT *, row_number() OVER (PARTITION BY fecha_corte, oficina ORDER BY gap_a_siguiente_categoria, id_cliente) AS posicion
      FROM enriched WHERE gap_a_siguiente_categoria IS NOT NULL) e
LEFT JOIN oficinas o ON e.oficina = o.oficina WHERE e.posicion <= 10
