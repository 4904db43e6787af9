,
measured AS (
  SELECT fecha_corte, upper(regexp_replace(tipcart, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS codigo,
    unnest(['antig', 'edad', 'totalpasta', 'renta_final', 'gastos_tot', 'nivren', 'margecomercialut', 'credit', 'revolving', 'tothipo', 'nominaimp', 'rdom', 'tpv']) AS columna,
    unnest([antig::DOUBLE, edad::DOUBLE, totalpasta::DOUBLE, renta_final::DOUBLE, gastos_tot::DOUBLE, nivren::DOUBLE, margecomercialut::DOUBLE, credit::DOUBLE, revolving::DOUBLE, tothipo::DOUBLE, nominaimp::DOUBLE, rdom::DOUBLE, tpv::DOUBLE]) AS valor
  FROM enriched
),
ranked AS (
  SELECT fecha_corte, columna, codigo,
    rank() OVER w + (count(*) OVER (PARTITION BY fecha_corte, columna, valor) - 1) / 2 - (count(*) OVER (PARTITION BY fecha_corte, columna) + 1) / 2 AS r
  FROM measured WHERE codigo IS NOT NULL AND valor IS NOT NULL
  WINDOW w AS (PARTITION BY fecha_corte, columna ORDER BY valor)
),
codes AS (SELECT fecha_corte, columna, codigo, count(*) AS n, sum(r) AS total, sum(r * r) AS squares FROM ranked GROUP BY ALL),
tested AS (
  SELECT fecha_corte, columna, sum(n)::BIGINT AS n, count(*) AS codigos,
    CASE WHEN count(*) > 1 AND sum(squares) > 0 THEN sum(total * total / n) / sum(squares) END AS separacion
  FROM codes GROUP BY ALL
)
SELECT fecha_corte, columna, coalesce(n, 0) AS n, coalesce(codigos, 0) AS codigos, separacion, (n - 1) * separacion AS h
FROM (SELECT DISTINCT fecha_corte, columna FROM measured) LEFT JOIN tested USING (fecha_corte, columna)
