-- The consolidated snapshot: per cut and customer, the row of the latest delivery.
consolidated AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fecha_corte, id_cliente ORDER BY recibido_en DESC, archivo DESC, fila ASC) AS __rn
    FROM cartera WHERE id_cliente IS NOT NULL)
  WHERE __rn = 1
)
