,
names AS (SELECT ['id_cliente', 'oficina', 'antig', 'edad', 'totalpasta', 'renta_final', 'nivren', 'gastos_tot', 'fase', 'tipcart', 'margecomercialut', 'credit', 'revolving', 'tothipo', 'nominaimp', 'rdom', 'tpv', 'impoped', 'sio_vinculacion', 'sio_desvinculacion', 'sio_ahorro', 'sio_aldia', 'sio_captacion', 'sio_financiacion', 'sio_mediospago', 'sio_transaccionalidad', 'sio_proteccion', 'sio_noaccionable', 'sio_accionabilidad', 'jubilados', 'entre18_45', 'entre46_65', 'tipofamilia', 'menores18', 'miembrosfamilia', 'ind_cuentaexpansion', 'ind_cuentaexpansionnegocios', 'ind_cuentaexpansionpremium', 'ind_cuentaexperiencia', 'ind_cuentaprimera', 'ind_cuentaproyeccion', 'ind_cvautonomos', 'ind_cvdirect', 'ind_cvhabit', 'ind_cvjove', 'ind_cvjunior', 'ind_cvmas', 'ind_cvprestige', 'ind_cvsenior', 'ind_estalinv', 'ind_estalvi', 'ind_fi', 'ind_fialtent', 'ind_pp', 'ind_ppassoci', 'ind_ppemp', 'ind_pprest', 'ind_diposit', 'ind_bonsestruc', 'ind_cialp', 'ind_gransel', 'ind_rentvitindiv', 'ind_renttempind', 'ind_renttempcol', 'ind_vrdafix', 'ind_rfixaval', 'ind_asvidaestgarcol', 'ind_asvidaestulinkc', 'ind_restorvrf', 'ind_credf', 'ind_credv', 'ind_hipfix', 'ind_hipmixt', 'ind_hipoteca', 'ind_hipvar'] AS names),
patterns AS (
  SELECT fecha_corte, list_filter([CASE WHEN id_cliente IS NULL THEN 1 END, CASE WHEN oficina IS NULL THEN 2 END, CASE WHEN antig IS NULL THEN 3 END, CASE WHEN edad IS NULL THEN 4 END, CASE WHEN totalpasta IS NULL THEN 5 END, CASE WHEN renta_final IS NULL THEN 6 END, CASE WHEN nivren IS NULL THEN 7 END, CASE WHEN gastos_tot IS NULL THEN 8 END, CASE WHEN fase IS NULL THEN 9 END, CASE WHEN tipcart IS NULL THEN 10 END, CASE WHEN margecomercialut IS NULL THEN 11 END, CASE WHEN credit IS NULL THEN 12 END, CASE WHEN revolving IS NULL THEN 13 END, CASE WHEN tothipo IS NULL THEN 14 END, CASE WHEN nominaimp IS NULL THEN 15 END, CASE WHEN rdom IS NULL THEN 16 END, CASE WHEN tpv IS NULL THEN 17 END, CASE WHEN impoped IS NULL THEN 18 END, CASE WHEN sio_vinculacion IS NULL THEN 19 END, CASE WHEN sio_desvinculacion IS NULL THEN 20 END, CASE WHEN sio_ahorro IS NULL THEN 21 END, CASE WHEN sio_aldia IS NULL THEN 22 END, CASE WHEN sio_captacion IS NULL THEN 23 END, CASE WHEN sio_financiacion IS NULL THEN 24 END, CASE WHEN sio_mediospago IS NULL THEN 25 END, CASE WHEN sio_transaccionalidad IS NULL THEN 26 END, CASE WHEN sio_proteccion IS NULL THEN 27 END, CASE WHEN sio_noaccionable IS NULL THEN 28 END, CASE WHEN sio_accionabilidad IS NULL THEN 29 END, CASE WHEN jubilados IS NULL THEN 30 END, CASE WHEN entre18_45 IS NULL THEN 31 END, CASE WHEN entre46_65 IS NULL THEN 32 END, CASE WHEN tipofamilia IS NULL THEN 33 END, CASE WHEN menores18 IS NULL THEN 34 END, CASE WHEN miembrosfamilia IS NULL THEN 35 END, CASE WHEN ind_cuentaexpansion IS NULL THEN 36 END, CASE WHEN ind_cuentaexpansionnegocios IS NULL THEN 37 END, CASE WHEN ind_cuentaexpansionpremium IS NULL THEN 38 END, CASE WHEN ind_cuentaexperiencia IS NULL THEN 39 END, CASE WHEN ind_cuentaprimera IS NULL THEN 40 END, CASE WHEN ind_cuentaproyeccion IS NULL THEN 41 END, CASE WHEN ind_cvautonomos IS NULL THEN 42 END, CASE WHEN ind_cvdirect IS NULL THEN 43 END, CASE WHEN ind_cvhabit IS NULL THEN 44 END, CASE WHEN ind_cvjove IS NULL THEN 45 END, CASE WHEN ind_cvjunior IS NULL THEN 46 END, CASE WHEN ind_cvmas IS NULL THEN 47 END, CASE WHEN ind_cvprestige IS NULL THEN 48 END, CASE WHEN ind_cvsenior IS NULL THEN 49 END, CASE WHEN ind_estalinv IS NULL THEN 50 END, CASE WHEN ind_estalvi IS NULL THEN 51 END, CASE WHEN ind_fi IS NULL THEN 52 END, CASE WHEN ind_fialtent IS NULL THEN 53 END, CASE WHEN ind_pp IS NULL THEN 54 END, CASE WHEN ind_ppassoci IS NULL THEN 55 END, CASE WHEN ind_ppemp IS NULL THEN 56 END, CASE WHEN ind_pprest IS NULL THEN 57 END, CASE WHEN ind_diposit IS NULL THEN 58 END, CASE WHEN ind_bonsestruc IS NULL THEN 59 END, CASE WHEN ind_cialp IS NULL THEN 60 END, CASE WHEN ind_gransel IS NULL THEN 61 END, CASE WHEN ind_rentvitindiv IS NULL THEN 62 END, CASE WHEN ind_renttempind IS NULL THEN 63 END, CASE WHEN ind_renttempcol IS NULL THEN 64 END, CASE WHEN ind_vrdafix IS NULL THEN 65 END, CASE WHEN ind_rfixaval IS NULL THEN 66 END, CASE WHEN ind_asvidaestgarcol IS NULL THEN 67 END, CASE WHEN ind_asvidaestulinkc IS NULL THEN 68 END, CASE WHEN ind_restorvrf IS NULL THEN 69 END, CASE WHEN ind_credf IS NULL THEN 70 END, CASE WHEN ind_credv IS NULL THEN 71 END, CASE WHEN ind_hipfix IS NULL THEN 72 END, CASE WHEN ind_hipmixt IS NULL THEN 73 END, CASE WHEN ind_hipoteca IS NULL THEN 74 END, CASE WHEN ind_hipvar IS NULL THEN 75 END], lambda i: i IS NOT NULL) AS nulls, count(*) AS n
  FROM consolidated GROUP BY ALL
),
-- Complete groups are what the null columns of some rows have in common.
complete AS (
  WITH RECURSIVE common AS (
    SELECT fecha_corte, nulls FROM patterns
    UNION
    SELECT c.fecha_corte, list_filter(c.nulls, lambda i: list_contains(p.nulls, i))
    FROM common c JOIN patterns p ON p.fecha_corte = c.fecha_corte
  )
  SELECT * FROM common WHERE len(nulls) > 0
),
counted AS (
  SELECT c.fecha_corte, c.nulls, sum(p.n)::BIGINT AS filas
  FROM complete c JOIN patterns p ON p.fecha_corte = c.fecha_corte AND list_has_all(p.nulls, c.nulls) GROUP BY ALL
)
SELECT c.fecha_corte, list_transform(c.nulls, lambda i: names[i]) AS columnas, c.filas, c.filas / t.filas AS cuota
FROM counted c JOIN (SELECT fecha_corte, sum(n) AS filas FROM patterns GROUP BY ALL) t USING (fecha_corte) CROSS JOIN names
WHERE c.filas * 100 >= t.filas
