, held AS (
  SELECT h.fecha_corte, h.id_cliente, h.producto, p.posicion
  FROM (UNPIVOT (SELECT fecha_corte, id_cliente, CAST(COLUMNS('^ind_') AS BIGINT) FROM enriched)
        ON COLUMNS('^ind_') INTO NAME producto VALUE valor) h
  JOIN productos p ON p.columna = h.producto
  WHERE h.valor = 1
),
holders AS (SELECT fecha_corte, producto, count(*) AS n FROM held GROUP BY fecha_corte, producto),
held_together AS (
  SELECT a.fecha_corte, a.producto AS por_producto, a.posicion AS por_posicion, b.producto, b.posicion, count(*) AS n
  FROM held a JOIN held b ON a.fecha_corte = b.fecha_corte AND a.id_cliente = b.id_cliente AND a.producto <> b.producto
  GROUP BY ALL
),
candidates AS (
  SELECT h.fecha_corte, h.id_cliente, t.producto, t.posicion, t.por_producto, t.n / o.n AS confianza,
    row_number() OVER (PARTITION BY h.fecha_corte, h.id_cliente, t.producto ORDER BY t.n / o.n DESC, t.por_posicion) AS puesto
  FROM held h
  JOIN held_together t ON t.fecha_corte = h.fecha_corte AND t.por_producto = h.producto
  JOIN holders o ON o.fecha_corte = h.fecha_corte AND o.producto = h.producto
  ANTI JOIN held own ON own.fecha_corte = h.fecha_corte AND own.id_cliente = h.id_cliente AND own.producto = t.producto
)
SELECT fecha_corte, id_cliente, CAST(orden AS INTEGER) AS posicion, producto, por_producto, confianza
FROM (SELECT * EXCLUDE (posicion), row_number() OVER (
        PARTITION BY fecha_corte, id_cliente ORDER BY confianza DESC, posicion) AS orden
      FROM candidates WHERE puesto = 1)
WHERE orden <= 3
