, null_counts AS (
  SELECT fecha_corte, count(*) AS filas, [
    struct_pack(columna := 'archivo', tipo := 'string', nulos := CAST(count_if(archivo IS NULL) AS BIGINT)),
    struct_pack(columna := 'fila', tipo := 'bigint', nulos := CAST(count_if(fila IS NULL) AS BIGINT)),
    struct_pack(columna := 'fecha_corte', tipo := 'date', nulos := CAST(count_if(fecha_corte IS NULL) AS BIGINT)),
    struct_pack(columna := 'recibido_en', tipo := 'timestamp', nulos := CAST(count_if(recibido_en IS NULL) AS BIGINT)),
    struct_pack(columna := 'id_cliente', tipo := 'bigint', nulos := CAST(count_if(id_cliente IS NULL) AS BIGINT)),
    struct_pack(columna := 'oficina', tipo := 'bigint', nulos := CAST(count_if(oficina IS NULL) AS BIGINT)),
    struct_pack(columna := 'antig', tipo := 'bigint', nulos := CAST(count_if(antig IS NULL) AS BIGINT)),
    struct_pack(columna := 'edad', tipo := 'double', nulos := CAST(count_if(edad IS NULL) AS BIGINT)),
    struct_pack(columna := 'totalpasta', tipo := 'double', nulos := CAST(count_if(totalpasta IS NULL) AS BIGINT)),
    struct_pack(columna := 'renta_final', tipo := 'double', nulos := CAST(count_if(renta_final IS NULL) AS BIGINT)),
    struct_pack(columna := 'nivren', tipo := 'bigint', nulos := CAST(count_if(nivren IS NULL) AS BIGINT)),
    struct_pack(columna := 'gastos_tot', tipo := 'string', nulos := CAST(count_if(gastos_tot IS NULL) AS BIGINT)),
    struct_pack(columna := 'fase', tipo := 'double', nulos := CAST(count_if(fase IS NULL) AS BIGINT)),
    struct_pack(columna := 'tipcart', tipo := 'string', nulos := CAST(count_if(tipcart IS NULL) AS BIGINT)),
    struct_pack(columna := 'margecomercialut', tipo := 'double', nulos := CAST(count_if(margecomercialut IS NULL) AS BIGINT)),
    struct_pack(columna := 'credit', tipo := 'double', nulos := CAST(count_if(credit IS NULL) AS BIGINT)),
    struct_pack(columna := 'revolving', tipo := 'double', nulos := CAST(count_if(revolving IS NULL) AS BIGINT)),
    struct_pack(columna := 'tothipo', tipo := 'double', nulos := CAST(count_if(tothipo IS NULL) AS BIGINT)),
    struct_pack(columna := 'nominaimp', tipo := 'double', nulos := CAST(count_if(nominaimp IS NULL) AS BIGINT)),
    struct_pack(columna := 'rdom', tipo := 'double', nulos := CAST(count_if(rdom IS NULL) AS BIGINT)),
    struct_pack(columna := 'tpv', tipo := 'double', nulos := CAST(count_if(tpv IS NULL) AS BIGINT)),
    struct_pack(columna := 'impoped', tipo := 'double', nulos := CAST(count_if(impoped IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_vinculacion', tipo := 'double', nulos := CAST(count_if(sio_vinculacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_desvinculacion', tipo := 'double', nulos := CAST(count_if(sio_desvinculacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_ahorro', tipo := 'double', nulos := CAST(count_if(sio_ahorro IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_aldia', tipo := 'double', nulos := CAST(count_if(sio_aldia IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_captacion', tipo := 'double', nulos := CAST(count_if(sio_captacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_financiacion', tipo := 'double', nulos := CAST(count_if(sio_financiacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_mediospago', tipo := 'double', nulos := CAST(count_if(sio_mediospago IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_transaccionalidad', tipo := 'double', nulos := CAST(count_if(sio_transaccionalidad IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_proteccion', tipo := 'double', nulos := CAST(count_if(sio_proteccion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_noaccionable', tipo := 'double', nulos := CAST(count_if(sio_noaccionable IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_accionabilidad', tipo := 'double', nulos := CAST(count_if(sio_accionabilidad IS NULL) AS BIGINT)),
    struct_pack(columna := 'jubilados', tipo := 'bigint', nulos := CAST(count_if(jubilados IS NULL) AS BIGINT)),
    struct_pack(columna := 'entre18_45', tipo := 'bigint', nulos := CAST(count_if(entre18_45 IS NULL) AS BIGINT)),
    struct_pack(columna := 'entre46_65', tipo := 'bigint', nulos := CAST(count_if(entre46_65 IS NULL) AS BIGINT)),
    struct_pack(columna := 'tipofamilia', tipo := 'bigint', nulos := CAST(count_if(tipofamilia IS NULL) AS BIGINT)),
    struct_pack(columna := 'menores18', tipo := 'bigint', nulos := CAST(count_if(menores18 IS NULL) AS BIGINT)),
    struct_pack(columna := 'miembrosfamilia', tipo := 'bigint', nulos := CAST(count_if(miembrosfamilia IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexpansion', tipo := 'int', nulos := CAST(count_if(ind_cuentaexpansion IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexpansionnegocios', tipo := 'int', nulos := CAST(count_if(ind_cuentaexpansionnegocios IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexpansionpremium', tipo := 'int', nulos := CAST(count_if(ind_cuentaexpansionpremium IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexperiencia', tipo := 'int', nulos := CAST(count_if(ind_cuentaexperiencia IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaprimera', tipo := 'int', nulos := CAST(count_if(ind_cuentaprimera IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaproyeccion', tipo := 'int', nulos := CAST(count_if(ind_cuentaproyeccion IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvautonomos', tipo := 'int', nulos := CAST(count_if(ind_cvautonomos IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvdirect', tipo := 'int', nulos := CAST(count_if(ind_cvdirect IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvhabit', tipo := 'int', nulos := CAST(count_if(ind_cvhabit IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvjove', tipo := 'int', nulos := CAST(count_if(ind_cvjove IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvjunior', tipo := 'int', nulos := CAST(count_if(ind_cvjunior IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvmas', tipo := 'int', nulos := CAST(count_if(ind_cvmas IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvprestige', tipo := 'int', nulos := CAST(count_if(ind_cvprestige IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvsenior', tipo := 'int', nulos := CAST(count_if(ind_cvsenior IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_estalinv', tipo := 'int', nulos := CAST(count_if(ind_estalinv IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_estalvi', tipo := 'int', nulos := CAST(count_if(ind_estalvi IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_fi', tipo := 'int', nulos := CAST(count_if(ind_fi IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_fialtent', tipo := 'int', nulos := CAST(count_if(ind_fialtent IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_pp', tipo := 'int', nulos := CAST(count_if(ind_pp IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_ppassoci', tipo := 'int', nulos := CAST(count_if(ind_ppassoci IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_ppemp', tipo := 'int', nulos := CAST(count_if(ind_ppemp IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_pprest', tipo := 'int', nulos := CAST(count_if(ind_pprest IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_diposit', tipo := 'int', nulos := CAST(count_if(ind_diposit IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_bonsestruc', tipo := 'int', nulos := CAST(count_if(ind_bonsestruc IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cialp', tipo := 'int', nulos := CAST(count_if(ind_cialp IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_gransel', tipo := 'int', nulos := CAST(count_if(ind_gransel IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_rentvitindiv', tipo := 'int', nulos := CAST(count_if(ind_rentvitindiv IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_renttempind', tipo := 'int', nulos := CAST(count_if(ind_renttempind IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_renttempcol', tipo := 'int', nulos := CAST(count_if(ind_renttempcol IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_vrdafix', tipo := 'int', nulos := CAST(count_if(ind_vrdafix IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_rfixaval', tipo := 'int', nulos := CAST(count_if(ind_rfixaval IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_asvidaestgarcol', tipo := 'int', nulos := CAST(count_if(ind_asvidaestgarcol IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_asvidaestulinkc', tipo := 'int', nulos := CAST(count_if(ind_asvidaestulinkc IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_restorvrf', tipo := 'int', nulos := CAST(count_if(ind_restorvrf IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_credf', tipo := 'int', nulos := CAST(count_if(ind_credf IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_credv', tipo := 'int', nulos := CAST(count_if(ind_credv IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipfix', tipo := 'int', nulos := CAST(count_if(ind_hipfix IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipmixt', tipo := 'int', nulos := CAST(count_if(ind_hipmixt IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipoteca', tipo := 'int', nulos := CAST(count_if(ind_hipoteca IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipvar', tipo := 'int', nulos := CAST(count_if(ind_hipvar IS NULL) AS BIGINT))
  ] AS e FROM consolidated GROUP BY fecha_corte
), null_long AS (
  SELECT fecha_corte, u.e.columna AS columna, u.e.tipo AS tipo, u.e.nulos AS nulos,
    round_even(u.e.nulos * 100.0 / filas, 1) AS pct
  FROM (SELECT fecha_corte, filas, unnest(e) AS e FROM null_counts) u
)
SELECT fecha_corte, columna, tipo, nulos, pct,
  CAST(row_number() OVER (PARTITION BY fecha_corte ORDER BY pct DESC, columna ASC) AS INTEGER) AS orden
FROM null_long
