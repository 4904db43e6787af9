, stability_cuts AS (
  SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS corte_anterior FROM (SELECT DISTINCT fecha_corte FROM enriched)
),
stability_rows AS (
  SELECT e.fecha_corte, e.id_cliente, e.nivel_categoria, c.corte_anterior,
    lag(e.fecha_corte) OVER (PARTITION BY e.id_cliente ORDER BY e.fecha_corte) AS prev_cut,
    lag(e.nivel_categoria) OVER (PARTITION BY e.id_cliente ORDER BY e.fecha_corte) AS prev_tier
  FROM enriched e JOIN stability_cuts c USING (fecha_corte)
),
stability_runs AS (
  SELECT *, sum(CASE WHEN coalesce(prev_cut = corte_anterior AND prev_tier IS NOT DISTINCT FROM nivel_categoria, false)
                     THEN 0 ELSE 1 END) OVER (PARTITION BY id_cliente ORDER BY fecha_corte) AS run
  FROM stability_rows
)
SELECT fecha_corte, id_cliente, nivel_categoria,
  row_number() OVER (PARTITION BY id_cliente, run ORDER BY fecha_corte) AS cortes_en_nivel
FROM stability_runs
