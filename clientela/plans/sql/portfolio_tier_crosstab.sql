SELECT c.fecha_corte, c.codigo, c.nivel_categoria, t.segmento, c.clientes,
  c.clientes / sum(c.clientes) OVER (PARTITION BY c.fecha_corte, c.codigo) AS cuota_codigo
FROM (SELECT fecha_corte, upper(regexp_replace(tipcart, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS codigo, nivel_categoria, count(*) AS clientes FROM enriched GROUP BY ALL) c
LEFT JOIN tipos_cartera t ON c.codigo = t.tipcart
