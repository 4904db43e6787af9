, changes_once AS (SELECT DISTINCT ON (id_novedad) *, strip_accents(upper(regexp_replace(operacion, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS op FROM novedades),
valid_changes AS (SELECT * FROM changes_once WHERE op IN ('ALTA', 'MODIFICACION', 'BAJA')),
master_last AS (
  SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY registrado_en DESC, id_novedad DESC) AS rn,
    count(*) OVER (PARTITION BY id_cliente) AS n
  FROM valid_changes
),
master AS (
  SELECT id_cliente, oficina, tipcart, edad, renta_final, nivren, id_novedad AS ultima_novedad,
    registrado_en AS actualizado_en, n AS num_cambios
  FROM master_last WHERE rn = 1 AND op <> 'BAJA'
),
snapshot AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_corte DESC) AS rn FROM consolidated) WHERE rn = 1
),
drift AS (
  SELECT s.id_cliente, v.atributo, s.fecha_corte, v.valor_instantanea, v.valor_maestro
  FROM snapshot s JOIN master m USING (id_cliente),
  LATERAL (VALUES
    ('oficina', CAST(s.oficina AS VARCHAR), CAST(m.oficina AS VARCHAR)),
    ('tipcart', upper(regexp_replace(s.tipcart, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), upper(regexp_replace(m.tipcart, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))),
    ('edad', printf('%.1f', s.edad), printf('%.1f', m.edad)),
    ('nivren', CAST(s.nivren AS VARCHAR), CAST(m.nivren AS VARCHAR))) AS v(atributo, valor_instantanea, valor_maestro)
)
SELECT * FROM drift WHERE valor_instantanea IS DISTINCT FROM valor_maestro
