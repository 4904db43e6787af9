SELECT fecha_corte, CAST(posicion AS INTEGER) AS posicion, id_cliente, nivel_categoria, totalpasta,
  siguiente_categoria, umbral_siguiente_categoria, gap_a_siguiente_categoria
FROM (SELECT *, row_number() OVER (PARTITION BY fecha_corte ORDER BY gap_a_siguiente_categoria ASC NULLS LAST, id_cliente) AS posicion
      FROM enriched) WHERE posicion <= 10
