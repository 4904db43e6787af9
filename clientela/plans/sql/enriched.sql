-- The enriched snapshot: cleaned per cut, with holdings, age segment, tier and upgrade gap.
enriched_first_medians AS (
  SELECT fecha_corte,
    median(fase) AS fase,
    median(sio_vinculacion) AS sio_vinculacion,
    median(sio_desvinculacion) AS sio_desvinculacion,
    median(sio_ahorro) AS sio_ahorro,
    median(sio_aldia) AS sio_aldia,
    median(sio_captacion) AS sio_captacion,
    median(sio_financiacion) AS sio_financiacion,
    median(sio_mediospago) AS sio_mediospago,
    median(sio_transaccionalidad) AS sio_transaccionalidad,
    median(sio_proteccion) AS sio_proteccion,
    median(sio_noaccionable) AS sio_noaccionable,
    median(sio_accionabilidad) AS sio_accionabilidad
  FROM consolidated GROUP BY fecha_corte
),
enriched_step1 AS (
  SELECT c.* REPLACE (
    coalesce(c.fase, m.fase) AS fase,
    coalesce(c.sio_vinculacion, m.sio_vinculacion) AS sio_vinculacion,
    coalesce(c.sio_desvinculacion, m.sio_desvinculacion) AS sio_desvinculacion,
    coalesce(c.sio_ahorro, m.sio_ahorro) AS sio_ahorro,
    coalesce(c.sio_aldia, m.sio_aldia) AS sio_aldia,
    coalesce(c.sio_captacion, m.sio_captacion) AS sio_captacion,
    coalesce(c.sio_financiacion, m.sio_financiacion) AS sio_financiacion,
    coalesce(c.sio_mediospago, m.sio_mediospago) AS sio_mediospago,
    coalesce(c.sio_transaccionalidad, m.sio_transaccionalidad) AS sio_transaccionalidad,
    coalesce(c.sio_proteccion, m.sio_proteccion) AS sio_proteccion,
    coalesce(c.sio_noaccionable, m.sio_noaccionable) AS sio_noaccionable,
    coalesce(c.sio_accionabilidad, m.sio_accionabilidad) AS sio_accionabilidad)
  FROM consolidated c JOIN enriched_first_medians m USING (fecha_corte)
),
enriched_kept AS (
  SELECT * REPLACE (
    CASE WHEN edad = 0 THEN NULL ELSE edad END AS edad,
    coalesce(CASE
      WHEN regexp_replace(replace(replace(gastos_tot, '€', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '-' THEN 0.0
      WHEN regexp_matches(regexp_replace(replace(replace(gastos_tot, '€', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
        THEN CAST(regexp_replace(replace(replace(gastos_tot, '€', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE)
    END, 0.0) AS gastos_tot)
  FROM enriched_step1 WHERE antig IS DISTINCT FROM 9999
),
enriched_second_medians AS (
  SELECT fecha_corte, median(renta_final) AS renta_final, median(edad) AS edad
  FROM enriched_kept GROUP BY fecha_corte
),
enriched_featured AS (
  SELECT c.* REPLACE (coalesce(c.renta_final, m.renta_final) AS renta_final, coalesce(c.edad, m.edad) AS edad),
    CAST(coalesce(ind_estalinv, 0) + coalesce(ind_fi, 0) + coalesce(ind_fialtent, 0) + coalesce(ind_pp, 0) + coalesce(ind_ppassoci, 0) + coalesce(ind_ppemp, 0) + coalesce(ind_pprest, 0) + coalesce(ind_diposit, 0) + coalesce(ind_bonsestruc, 0) + coalesce(ind_cialp, 0) + coalesce(ind_gransel, 0) + coalesce(ind_rentvitindiv, 0) + coalesce(ind_renttempind, 0) + coalesce(ind_renttempcol, 0) + coalesce(ind_vrdafix, 0) + coalesce(ind_rfixaval, 0) AS BIGINT) AS num_prod_inversion
  FROM enriched_kept c JOIN enriched_second_medians m USING (fecha_corte)
),
enriched_ranked AS (
  SELECT *,
    CAST(CASE WHEN num_prod_inversion > 0 THEN 1 ELSE 0 END AS INTEGER) AS tiene_inversion,
    CASE WHEN edad >= 0 AND edad <= 30 THEN 'Joven (<=30)'
         WHEN edad > 30 AND edad <= 45 THEN 'Adulto (31-45)'
         WHEN edad > 45 AND edad <= 65 THEN 'Senior (46-65)'
         WHEN edad > 65 AND edad <= 120 THEN 'Jubilado (65+)' END AS segmento_edad,
    CASE WHEN totalpasta IS NOT NULL THEN row_number() OVER (
      PARTITION BY fecha_corte ORDER BY totalpasta ASC NULLS LAST, archivo, fila) END AS __rango,
    count(totalpasta) OVER (PARTITION BY fecha_corte) AS __n
  FROM enriched_featured
),
enriched_tiered AS (
  SELECT * EXCLUDE (__rango, __n),
    CAST(CASE WHEN __rango IS NULL THEN NULL WHEN __n = 1 THEN 1
         ELSE greatest(1, ceil(5.0 * (__rango - 1) / (__n - 1))) END AS INTEGER) AS __orden
  FROM enriched_ranked
),
enriched_ladder AS (
  SELECT fecha_corte, __orden,
    lead(__orden) OVER (PARTITION BY fecha_corte ORDER BY __orden) AS __siguiente,
    lead(umbral) OVER (PARTITION BY fecha_corte ORDER BY __orden) AS __umbral_siguiente
  FROM (SELECT fecha_corte, __orden, min(totalpasta) AS umbral FROM enriched_tiered
        WHERE __orden IS NOT NULL GROUP BY ALL)
),
enriched AS (
  SELECT t.* EXCLUDE (__orden),
    ['Bronce', 'Plata', 'Oro', 'Platino', 'Black'][t.__orden] AS nivel_categoria,
    ['Bronce', 'Plata', 'Oro', 'Platino', 'Black'][l.__siguiente] AS siguiente_categoria,
    l.__umbral_siguiente AS umbral_siguiente_categoria,
    CASE WHEN l.__umbral_siguiente - t.totalpasta < 0 THEN 0.0 ELSE l.__umbral_siguiente - t.totalpasta END
      AS gap_a_siguiente_categoria
  FROM enriched_tiered t LEFT JOIN enriched_ladder l ON t.fecha_corte = l.fecha_corte AND t.__orden = l.__orden
)
