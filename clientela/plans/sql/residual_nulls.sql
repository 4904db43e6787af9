, residual_counts AS (
  SELECT fecha_corte, count(*) AS filas, [
    struct_pack(columna := 'archivo', nulos := CAST(count_if(archivo IS NULL) AS BIGINT)),
    struct_pack(columna := 'fila', nulos := CAST(count_if(fila IS NULL) AS BIGINT)),
    struct_pack(columna := 'fecha_corte', nulos := CAST(count_if(fecha_corte IS NULL) AS BIGINT)),
    struct_pack(columna := 'recibido_en', nulos := CAST(count_if(recibido_en IS NULL) AS BIGINT)),
    struct_pack(columna := 'id_cliente', nulos := CAST(count_if(id_cliente IS NULL) AS BIGINT)),
    struct_pack(columna := 'oficina', nulos := CAST(count_if(oficina IS NULL) AS BIGINT)),
    struct_pack(columna := 'antig', nulos := CAST(count_if(antig IS NULL) AS BIGINT)),
    struct_pack(columna := 'edad', nulos := CAST(count_if(edad IS NULL) AS BIGINT)),
    struct_pack(columna := 'totalpasta', nulos := CAST(count_if(totalpasta IS NULL) AS BIGINT)),
    struct_pack(columna := 'renta_final', nulos := CAST(count_if(renta_final IS NULL) AS BIGINT)),
    struct_pack(columna := 'nivren', nulos := CAST(count_if(nivren IS NULL) AS BIGINT)),
    struct_pack(columna := 'gastos_tot', nulos := CAST(count_if(gastos_tot IS NULL) AS BIGINT)),
    struct_pack(columna := 'fase', nulos := CAST(count_if(fase IS NULL) AS BIGINT)),
    struct_pack(columna := 'tipcart', nulos := CAST(count_if(tipcart IS NULL) AS BIGINT)),
    struct_pack(columna := 'margecomercialut', nulos := CAST(count_if(margecomercialut IS NULL) AS BIGINT)),
    struct_pack(columna := 'credit', nulos := CAST(count_if(credit IS NULL) AS BIGINT)),
    struct_pack(columna := 'revolving', nulos := CAST(count_if(revolving IS NULL) AS BIGINT)),
    struct_pack(columna := 'tothipo', nulos := CAST(count_if(tothipo IS NULL) AS BIGINT)),
    struct_pack(columna := 'nominaimp', nulos := CAST(count_if(nominaimp IS NULL) AS BIGINT)),
    struct_pack(columna := 'rdom', nulos := CAST(count_if(rdom IS NULL) AS BIGINT)),
    struct_pack(columna := 'tpv', nulos := CAST(count_if(tpv IS NULL) AS BIGINT)),
    struct_pack(columna := 'impoped', nulos := CAST(count_if(impoped IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_vinculacion', nulos := CAST(count_if(sio_vinculacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_desvinculacion', nulos := CAST(count_if(sio_desvinculacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_ahorro', nulos := CAST(count_if(sio_ahorro IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_aldia', nulos := CAST(count_if(sio_aldia IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_captacion', nulos := CAST(count_if(sio_captacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_financiacion', nulos := CAST(count_if(sio_financiacion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_mediospago', nulos := CAST(count_if(sio_mediospago IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_transaccionalidad', nulos := CAST(count_if(sio_transaccionalidad IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_proteccion', nulos := CAST(count_if(sio_proteccion IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_noaccionable', nulos := CAST(count_if(sio_noaccionable IS NULL) AS BIGINT)),
    struct_pack(columna := 'sio_accionabilidad', nulos := CAST(count_if(sio_accionabilidad IS NULL) AS BIGINT)),
    struct_pack(columna := 'jubilados', nulos := CAST(count_if(jubilados IS NULL) AS BIGINT)),
    struct_pack(columna := 'entre18_45', nulos := CAST(count_if(entre18_45 IS NULL) AS BIGINT)),
    struct_pack(columna := 'entre46_65', nulos := CAST(count_if(entre46_65 IS NULL) AS BIGINT)),
    struct_pack(columna := 'tipofamilia', nulos := CAST(count_if(tipofamilia IS NULL) AS BIGINT)),
    struct_pack(columna := 'menores18', nulos := CAST(count_if(menores18 IS NULL) AS BIGINT)),
    struct_pack(columna := 'miembrosfamilia', nulos := CAST(count_if(miembrosfamilia IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexpansion', nulos := CAST(count_if(ind_cuentaexpansion IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexpansionnegocios', nulos := CAST(count_if(ind_cuentaexpansionnegocios IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexpansionpremium', nulos := CAST(count_if(ind_cuentaexpansionpremium IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaexperiencia', nulos := CAST(count_if(ind_cuentaexperiencia IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaprimera', nulos := CAST(count_if(ind_cuentaprimera IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cuentaproyeccion', nulos := CAST(count_if(ind_cuentaproyeccion IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvautonomos', nulos := CAST(count_if(ind_cvautonomos IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvdirect', nulos := CAST(count_if(ind_cvdirect IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvhabit', nulos := CAST(count_if(ind_cvhabit IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvjove', nulos := CAST(count_if(ind_cvjove IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvjunior', nulos := CAST(count_if(ind_cvjunior IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvmas', nulos := CAST(count_if(ind_cvmas IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvprestige', nulos := CAST(count_if(ind_cvprestige IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cvsenior', nulos := CAST(count_if(ind_cvsenior IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_estalinv', nulos := CAST(count_if(ind_estalinv IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_estalvi', nulos := CAST(count_if(ind_estalvi IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_fi', nulos := CAST(count_if(ind_fi IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_fialtent', nulos := CAST(count_if(ind_fialtent IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_pp', nulos := CAST(count_if(ind_pp IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_ppassoci', nulos := CAST(count_if(ind_ppassoci IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_ppemp', nulos := CAST(count_if(ind_ppemp IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_pprest', nulos := CAST(count_if(ind_pprest IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_diposit', nulos := CAST(count_if(ind_diposit IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_bonsestruc', nulos := CAST(count_if(ind_bonsestruc IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_cialp', nulos := CAST(count_if(ind_cialp IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_gransel', nulos := CAST(count_if(ind_gransel IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_rentvitindiv', nulos := CAST(count_if(ind_rentvitindiv IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_renttempind', nulos := CAST(count_if(ind_renttempind IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_renttempcol', nulos := CAST(count_if(ind_renttempcol IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_vrdafix', nulos := CAST(count_if(ind_vrdafix IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_rfixaval', nulos := CAST(count_if(ind_rfixaval IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_asvidaestgarcol', nulos := CAST(count_if(ind_asvidaestgarcol IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_asvidaestulinkc', nulos := CAST(count_if(ind_asvidaestulinkc IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_restorvrf', nulos := CAST(count_if(ind_restorvrf IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_credf', nulos := CAST(count_if(ind_credf IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_credv', nulos := CAST(count_if(ind_credv IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipfix', nulos := CAST(count_if(ind_hipfix IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipmixt', nulos := CAST(count_if(ind_hipmixt IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipoteca', nulos := CAST(count_if(ind_hipoteca IS NULL) AS BIGINT)),
    struct_pack(columna := 'ind_hipvar', nulos := CAST(count_if(ind_hipvar IS NULL) AS BIGINT)),
    struct_pack(columna := 'num_prod_inversion', nulos := CAST(count_if(num_prod_inversion IS NULL) AS BIGINT)),
    struct_pack(columna := 'tiene_inversion', nulos := CAST(count_if(tiene_inversion IS NULL) AS BIGINT)),
    struct_pack(columna := 'segmento_edad', nulos := CAST(count_if(segmento_edad IS NULL) AS BIGINT)),
    struct_pack(columna := 'nivel_categoria', nulos := CAST(count_if(nivel_categoria IS NULL) AS BIGINT)),
    struct_pack(columna := 'siguiente_categoria', nulos := CAST(count_if(siguiente_categoria IS NULL) AS BIGINT)),
    struct_pack(columna := 'umbral_siguiente_categoria', nulos := CAST(count_if(umbral_siguiente_categoria IS NULL) AS BIGINT)),
    struct_pack(columna := 'gap_a_siguiente_categoria', nulos := CAST(count_if(gap_a_siguiente_categoria IS NULL) AS BIGINT))] AS e FROM enriched GROUP BY fecha_corte
)
SELECT fecha_corte, u.e.columna AS columna, u.e.nulos AS nulos, round_even(u.e.nulos * 100.0 / filas, 1) AS pct
FROM (SELECT fecha_corte, filas, unnest(e) AS e FROM residual_counts) u WHERE u.e.nulos > 0
