, year_rows AS (
  SELECT fecha_corte, id_cliente, antig, totalpasta, archivo, fila FROM consolidated
  UNION ALL
  SELECT fecha_corte, id_cliente, antig, totalpasta, archivo, fila FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fecha_corte, id_cliente ORDER BY recibido_en DESC, archivo DESC, fila ASC) AS puesto
    FROM cartera_previa
    WHERE id_cliente IS NOT NULL AND fecha_corte NOT IN (SELECT fecha_corte FROM consolidated))
  WHERE puesto = 1
),
year_cuts AS (
  SELECT fecha_corte, lag(fecha_corte, 12) OVER (ORDER BY fecha_corte) AS corte_anterior
  FROM (SELECT DISTINCT fecha_corte FROM year_rows)
),
year_tiers AS (
  SELECT fecha_corte, id_cliente,
    CAST(CASE WHEN rango IS NULL THEN NULL WHEN n = 1 THEN 1
              ELSE greatest(1, ceil(5.0 * (rango - 1) / (n - 1))) END AS INTEGER) AS nivel
  FROM (SELECT fecha_corte, id_cliente,
          CASE WHEN totalpasta IS NOT NULL THEN row_number() OVER (
            PARTITION BY fecha_corte ORDER BY totalpasta ASC NULLS LAST, archivo, fila) END AS rango,
          count(totalpasta) OVER (PARTITION BY fecha_corte) AS n
        FROM year_rows WHERE antig IS DISTINCT FROM 9999)
)
SELECT t.fecha_corte, t.id_cliente, c.corte_anterior,
  ['Bronce', 'Plata', 'Oro', 'Platino', 'Black'][t.nivel] AS nivel_actual,
  ['Bronce', 'Plata', 'Oro', 'Platino', 'Black'][p.nivel] AS nivel_anterior,
  p.id_cliente IS NOT NULL AS presente_antes,
  coalesce(t.nivel > p.nivel, false) AS sube, coalesce(t.nivel < p.nivel, false) AS baja
FROM year_tiers t JOIN year_cuts c ON t.fecha_corte = c.fecha_corte AND c.corte_anterior IS NOT NULL
LEFT JOIN year_tiers p ON p.fecha_corte = c.corte_anterior AND p.id_cliente = t.id_cliente
