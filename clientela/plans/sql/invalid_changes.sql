, changes_once AS (SELECT DISTINCT ON (id_novedad) *, strip_accents(upper(regexp_replace(operacion, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS op FROM novedades),
valid_changes AS (SELECT * FROM changes_once WHERE op IN ('ALTA', 'MODIFICACION', 'BAJA')),
instants AS (SELECT id_cliente, registrado_en, count(*) AS n FROM valid_changes GROUP BY 1, 2),
checked AS (
  SELECT c.id_novedad, c.id_cliente, c.operacion, c.registrado_en, list_filter([
    CASE WHEN c.op IS NULL OR c.op NOT IN ('ALTA', 'MODIFICACION', 'BAJA') THEN 'operacion_desconocida' END,
    CASE WHEN c.id_cliente NOT IN (SELECT id_cliente FROM cartera WHERE id_cliente IS NOT NULL) THEN 'cliente_desconocido' END,
    CASE WHEN c.op IN ('ALTA', 'MODIFICACION') AND (c.oficina IS NULL OR c.tipcart IS NULL OR c.edad IS NULL OR c.nivren IS NULL)
         THEN 'valores_nulos' END,
    CASE WHEN c.oficina IS NOT NULL AND c.oficina NOT IN (SELECT oficina FROM oficinas) THEN 'oficina_desconocida' END,
    CASE WHEN coalesce(i.n, 0) - CASE WHEN c.op IN ('ALTA', 'MODIFICACION', 'BAJA') THEN 1 ELSE 0 END >= 1 THEN 'empate' END
  ], lambda x: x IS NOT NULL) AS motivos
  FROM changes_once c LEFT JOIN instants i ON c.id_cliente = i.id_cliente AND c.registrado_en = i.registrado_en
)
SELECT * FROM checked WHERE len(motivos) > 0
