SELECT gastos_tot,
  CASE WHEN t = '-' THEN 0.0 WHEN regexp_matches(t, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(t AS DOUBLE) END AS importe,
  coalesce(CASE WHEN t = '-' THEN 0.0 WHEN regexp_matches(t, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(t AS DOUBLE) END, 0.0) AS importe_o_cero,
  filas
FROM (SELECT gastos_tot, regexp_replace(replace(replace(gastos_tot, '€', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t, count(*) AS filas
      FROM cartera GROUP BY gastos_tot)
