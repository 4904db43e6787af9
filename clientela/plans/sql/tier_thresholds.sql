SELECT fecha_corte, nivel_categoria, nivel_orden, clientes, umbral,
  lead(nivel_categoria) OVER w AS siguiente_categoria, lead(umbral) OVER w AS umbral_siguiente
FROM (SELECT fecha_corte, nivel_categoria,
        CAST(list_position(['Bronce', 'Plata', 'Oro', 'Platino', 'Black'], nivel_categoria) AS INTEGER) AS nivel_orden,
        count(*) AS clientes, min(totalpasta) AS umbral
      FROM enriched WHERE nivel_categoria IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY fecha_corte ORDER BY nivel_orden)
