,
flags AS (
  UNPIVOT (SELECT id_cliente, fecha_corte, segmento_edad, COLUMNS('^ind_') FROM enriched)
  ON COLUMNS('^ind_') INTO NAME producto VALUE held
),
taken AS (
  SELECT id_cliente, producto, min(fecha_corte) AS corte, coalesce(arg_min(segmento_edad, fecha_corte) = 'Joven (<=30)', false) AS joven
  FROM flags WHERE held = 1 GROUP BY ALL
),
followed AS (
  WITH RECURSIVE steps AS (
    SELECT id_cliente, [producto] AS secuencia, corte, joven FROM taken
    UNION ALL
    SELECT t.id_cliente, list_append(s.secuencia, t.producto), t.corte, t.joven
    FROM steps s JOIN taken t ON t.id_cliente = s.id_cliente AND t.corte > s.corte
  )
  SELECT * FROM steps
),
counted AS (SELECT secuencia, count(*) AS clientes, count_if(joven)::BIGINT AS jovenes FROM followed GROUP BY ALL),
everyone AS (SELECT count(DISTINCT id_cliente) AS clientes FROM enriched)
SELECT c.secuencia, c.clientes, c.clientes / coalesce(p.clientes, e.clientes) AS confianza, c.jovenes
FROM counted c CROSS JOIN everyone e LEFT JOIN counted p ON p.secuencia = c.secuencia[:-2]
WHERE c.clientes * 1000 >= e.clientes
