, described_long AS (
  SELECT fecha_corte, v.orden, v.columna, v.valor FROM consolidated,
  LATERAL (VALUES
    (1, 'antig', CAST(antig AS DOUBLE)),
    (2, 'edad', CAST(edad AS DOUBLE)),
    (3, 'totalpasta', CAST(totalpasta AS DOUBLE)),
    (4, 'renta_final', CAST(renta_final AS DOUBLE)),
    (5, 'nivren', CAST(nivren AS DOUBLE)),
    (6, 'margecomercialut', CAST(margecomercialut AS DOUBLE)),
    (7, 'credit', CAST(credit AS DOUBLE)),
    (8, 'revolving', CAST(revolving AS DOUBLE)),
    (9, 'tothipo', CAST(tothipo AS DOUBLE)),
    (10, 'nominaimp', CAST(nominaimp AS DOUBLE)),
    (11, 'rdom', CAST(rdom AS DOUBLE)),
    (12, 'tpv', CAST(tpv AS DOUBLE))) AS v(orden, columna, valor)
)
SELECT fecha_corte, columna, CAST(orden AS INTEGER) AS orden, count(valor) AS n, avg(valor) AS media,
  CASE WHEN count(valor) >= 2 THEN stddev_samp(valor) END AS desviacion, min(valor) AS minimo,
  quantile_cont(valor, 0.25) AS p25, quantile_cont(valor, 0.5) AS p50, quantile_cont(valor, 0.75) AS p75, max(valor) AS maximo
FROM described_long GROUP BY fecha_corte, columna, orden
