SELECT fecha_corte, patron, CAST(len(patron) AS INTEGER) AS num_columnas, count(*) AS filas
FROM (SELECT fecha_corte, list_filter([CASE WHEN id_cliente IS NULL THEN 'id_cliente' END, CASE WHEN oficina IS NULL THEN 'oficina' END, CASE WHEN antig IS NULL THEN 'antig' END, CASE WHEN edad IS NULL THEN 'edad' END, CASE WHEN totalpasta IS NULL THEN 'totalpasta' END, CASE WHEN renta_final IS NULL THEN 'renta_final' END, CASE WHEN nivren IS NULL THEN 'nivren' END, CASE WHEN gastos_tot IS NULL THEN 'gastos_tot' END, CASE WHEN fase IS NULL THEN 'fase' END, CASE WHEN tipcart IS NULL THEN 'tipcart' END, CASE WHEN margecomercialut IS NULL THEN 'margecomercialut' END, CASE WHEN credit IS NULL THEN 'credit' END, CASE WHEN revolving IS NULL THEN 'revolving' END, CASE WHEN tothipo IS NULL THEN 'tothipo' END, CASE WHEN nominaimp IS NULL THEN 'nominaimp' END, CASE WHEN rdom IS NULL THEN 'rdom' END, CASE WHEN tpv IS NULL THEN 'tpv' END, CASE WHEN impoped IS NULL THEN 'impoped' END, CASE WHEN sio_vinculacion IS NULL THEN 'sio_vinculacion' END, CASE WHEN sio_desvinculacion IS NULL THEN 'sio_desvinculacion' END, CASE WHEN sio_ahorro IS NULL THEN 'sio_ahorro' END, CASE WHEN sio_aldia IS NULL THEN 'sio_aldia' END, CASE WHEN sio_captacion IS NULL THEN 'sio_captacion' END, CASE WHEN sio_financiacion IS NULL THEN 'sio_financiacion' END, CASE WHEN sio_mediospago IS NULL THEN 'sio_mediospago' END, CASE WHEN sio_transaccionalidad IS NULL THEN 'sio_transaccionalidad' END, CASE WHEN sio_proteccion IS NULL THEN 'sio_proteccion' END, CASE WHEN sio_noaccionable IS NULL THEN 'sio_noaccionable' END, CASE WHEN sio_accionabilidad IS NULL THEN 'sio_accionabilidad' END, CASE WHEN jubilados IS NULL THEN 'jubilados' END, CASE WHEN entre18_45 IS NULL THEN 'entre18_45' END, CASE WHEN entre46_65 IS NULL THEN 'entre46_65' END, CASE WHEN tipofamilia IS NULL THEN 'tipofamilia' END, CASE WHEN menores18 IS NULL THEN 'menores18' END, CASE WHEN miembrosfamilia IS NULL THEN 'miembrosfamilia' END, CASE WHEN ind_cuentaexpansion IS NULL THEN 'ind_cuentaexpansion' END, CASE WHEN ind_cuentaexpansionnegocios IS NULL THEN 'ind_cuentaexpansionnegocios' END, CASE WHEN ind_cuentaexpansionpremium IS NULL THEN 'ind_cuentaexpansionpremium' END, CASE WHEN ind_cuentaexperiencia IS NULL THEN 'ind_cuentaexperiencia' END, CASE WHEN ind_cuentaprimera IS NULL THEN 'ind_cuentaprimera' END, CASE WHEN ind_cuentaproyeccion IS NULL THEN 'ind_cuentaproyeccion' END, CASE WHEN ind_cvautonomos IS NULL THEN 'ind_cvautonomos' END, CASE WHEN ind_cvdirect IS NULL THEN 'ind_cvdirect' END, CASE WHEN ind_cvhabit IS NULL THEN 'ind_cvhabit' END, CASE WHEN ind_cvjove IS NULL THEN 'ind_cvjove' END, CASE WHEN ind_cvjunior IS NULL THEN 'ind_cvjunior' END, CASE WHEN ind_cvmas IS NULL THEN 'ind_cvmas' END, CASE WHEN ind_cvprestige IS NULL THEN 'ind_cvprestige' END, CASE WHEN ind_cvsenior IS NULL THEN 'ind_cvsenior' END, CASE WHEN ind_estalinv IS NULL THEN 'ind_estalinv' END, CASE WHEN ind_estalvi IS NULL THEN 'ind_estalvi' END, CASE WHEN ind_fi IS NULL THEN 'ind_fi' END, CASE WHEN ind_fialtent IS NULL THEN 'ind_fialtent' END, CASE WHEN ind_pp IS NULL THEN 'ind_pp' END, CASE WHEN ind_ppassoci IS NULL THEN 'ind_ppassoci' END, CASE WHEN ind_ppemp IS NULL THEN 'ind_ppemp' END, CASE WHEN ind_pprest IS NULL THEN 'ind_pprest' END, CASE WHEN ind_diposit IS NULL THEN 'ind_diposit' END, CASE WHEN ind_bonsestruc IS NULL THEN 'ind_bonsestruc' END, CASE WHEN ind_cialp IS NULL THEN 'ind_cialp' END, CASE WHEN ind_gransel IS NULL THEN 'ind_gransel' END, CASE WHEN ind_rentvitindiv IS NULL THEN 'ind_rentvitindiv' END, CASE WHEN ind_renttempind IS NULL THEN 'ind_renttempind' END, CASE WHEN ind_renttempcol IS NULL THEN 'ind_renttempcol' END, CASE WHEN ind_vrdafix IS NULL THEN 'ind_vrdafix' END, CASE WHEN ind_rfixaval IS NULL THEN 'ind_rfixaval' END, CASE WHEN ind_asvidaestgarcol IS NULL THEN 'ind_asvidaestgarcol' END, CASE WHEN ind_asvidaestulinkc IS NULL THEN 'ind_asvidaestulinkc' END, CASE WHEN ind_restorvrf IS NULL THEN 'ind_restorvrf' END, CASE WHEN ind_credf IS NULL THEN 'ind_credf' END, CASE WHEN ind_credv IS NULL THEN 'ind_credv' END, CASE WHEN ind_hipfix IS NULL THEN 'ind_hipfix' END, CASE WHEN ind_hipmixt IS NULL THEN 'ind_hipmixt' END, CASE WHEN ind_hipoteca IS NULL THEN 'ind_hipoteca' END, CASE WHEN ind_hipvar IS NULL THEN 'ind_hipvar' END], lambda x: x IS NOT NULL) AS patron FROM consolidated)
GROUP BY fecha_corte, patron
