, changes_once AS (SELECT DISTINCT ON (id_novedad) *, strip_accents(upper(regexp_replace(operacion, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS op FROM novedades),
valid_changes AS (SELECT * FROM changes_once WHERE op IN ('ALTA', 'MODIFICACION', 'BAJA'))
SELECT id_cliente, oficina, tipcart, edad, renta_final, nivren, id_novedad, valido_desde, valido_hasta, valido_hasta IS NULL AS vigente
FROM (SELECT *, registrado_en AS valido_desde,
        lead(registrado_en) OVER (PARTITION BY id_cliente ORDER BY registrado_en, id_novedad) AS valido_hasta
      FROM valid_changes)
WHERE op <> 'BAJA'
