SELECT fecha_corte, id_cliente, totalpasta, rango, nivel_orden,
  ['Bronce', 'Plata', 'Oro', 'Platino', 'Black'][nivel_orden] AS nivel_categoria
FROM (SELECT *, CAST(CASE WHEN rango IS NULL THEN NULL WHEN n = 1 THEN 1
                    ELSE greatest(1, ceil(5.0 * (rango - 1) / (n - 1))) END AS INTEGER) AS nivel_orden
      FROM (SELECT fecha_corte, id_cliente, totalpasta,
              CASE WHEN totalpasta IS NOT NULL THEN row_number() OVER (
                PARTITION BY fecha_corte ORDER BY totalpasta ASC NULLS LAST, archivo, fila) END AS rango,
              count(totalpasta) OVER (PARTITION BY fecha_corte) AS n
            FROM consolidated WHERE antig IS DISTINCT FROM 9999))
