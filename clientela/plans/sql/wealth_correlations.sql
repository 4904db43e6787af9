, corr_rows AS (
  SELECT fecha_corte, v.x, v.y, v.xv, v.yv FROM consolidated, LATERAL (VALUES
    ('nivren', 'renta_final', CAST(nivren AS DOUBLE), renta_final),
    ('edad', 'totalpasta', CASE WHEN edad <> 0 THEN edad END, totalpasta)) AS v(x, y, xv, yv)
  WHERE antig IS DISTINCT FROM 9999
)
SELECT fecha_corte, x, y, CAST(count_if(xv IS NOT NULL AND yv IS NOT NULL) AS BIGINT) AS n,
  CASE WHEN count_if(xv IS NOT NULL AND yv IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN yv IS NOT NULL THEN xv END) > 0 AND stddev_samp(CASE WHEN xv IS NOT NULL THEN yv END) > 0
       THEN covar_samp(xv, yv) / (stddev_samp(CASE WHEN yv IS NOT NULL THEN xv END) * stddev_samp(CASE WHEN xv IS NOT NULL THEN yv END)) END AS r
FROM corr_rows GROUP BY ALL
