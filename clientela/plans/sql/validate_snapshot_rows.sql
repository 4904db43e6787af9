SELECT archivo, fila, fecha_corte, id_cliente, motivos FROM (
  SELECT r.archivo, r.fila, r.fecha_corte, r.id_cliente,
    list_filter([
      CASE WHEN r.id_cliente IS NULL THEN 'id_nulo' END,
      CASE WHEN r.edad IS NOT NULL AND (r.edad < 0 OR r.edad > 120) THEN 'edad_fuera_de_rango' END,
      CASE WHEN r.antig < 0 THEN 'antig_negativa' END,
      CASE WHEN r.totalpasta < 0 THEN 'pasta_negativa' END,
      CASE WHEN (ind_cuentaexpansion IS NOT NULL AND ind_cuentaexpansion NOT IN (0, 1)) OR (ind_cuentaexpansionnegocios IS NOT NULL AND ind_cuentaexpansionnegocios NOT IN (0, 1)) OR (ind_cuentaexpansionpremium IS NOT NULL AND ind_cuentaexpansionpremium NOT IN (0, 1)) OR (ind_cuentaexperiencia IS NOT NULL AND ind_cuentaexperiencia NOT IN (0, 1)) OR (ind_cuentaprimera IS NOT NULL AND ind_cuentaprimera NOT IN (0, 1)) OR (ind_cuentaproyeccion IS NOT NULL AND ind_cuentaproyeccion NOT IN (0, 1)) OR (ind_cvautonomos IS NOT NULL AND ind_cvautonomos NOT IN (0, 1)) OR (ind_cvdirect IS NOT NULL AND ind_cvdirect NOT IN (0, 1)) OR (ind_cvhabit IS NOT NULL AND ind_cvhabit NOT IN (0, 1)) OR (ind_cvjove IS NOT NULL AND ind_cvjove NOT IN (0, 1)) OR (ind_cvjunior IS NOT NULL AND ind_cvjunior NOT IN (0, 1)) OR (ind_cvmas IS NOT NULL AND ind_cvmas NOT IN (0, 1)) OR (ind_cvprestige IS NOT NULL AND ind_cvprestige NOT IN (0, 1)) OR (ind_cvsenior IS NOT NULL AND ind_cvsenior NOT IN (0, 1)) OR (ind_estalinv IS NOT NULL AND ind_estalinv NOT IN (0, 1)) OR (ind_estalvi IS NOT NULL AND ind_estalvi NOT IN (0, 1)) OR (ind_fi IS NOT NULL AND ind_fi NOT IN (0, 1)) OR (ind_fialtent IS NOT NULL AND ind_fialtent NOT IN (0, 1)) OR (ind_pp IS NOT NULL AND ind_pp NOT IN (0, 1)) OR (ind_ppassoci IS NOT NULL AND ind_ppassoci NOT IN (0, 1)) OR (ind_ppemp IS NOT NULL AND ind_ppemp NOT IN (0, 1)) OR (ind_pprest IS NOT NULL AND ind_pprest NOT IN (0, 1)) OR (ind_diposit IS NOT NULL AND ind_diposit NOT IN (0, 1)) OR (ind_bonsestruc IS NOT NULL AND ind_bonsestruc NOT IN (0, 1)) OR (ind_cialp IS NOT NULL AND ind_cialp NOT IN (0, 1)) OR (ind_gransel IS NOT NULL AND ind_gransel NOT IN (0, 1)) OR (ind_rentvitindiv IS NOT NULL AND ind_rentvitindiv NOT IN (0, 1)) OR (ind_renttempind IS NOT NULL AND ind_renttempind NOT IN (0, 1)) OR (ind_renttempcol IS NOT NULL AND ind_renttempcol NOT IN (0, 1)) OR (ind_vrdafix IS NOT NULL AND ind_vrdafix NOT IN (0, 1)) OR (ind_rfixaval IS NOT NULL AND ind_rfixaval NOT IN (0, 1)) OR (ind_asvidaestgarcol IS NOT NULL AND ind_asvidaestgarcol NOT IN (0, 1)) OR (ind_asvidaestulinkc IS NOT NULL AND ind_asvidaestulinkc NOT IN (0, 1)) OR (ind_restorvrf IS NOT NULL AND ind_restorvrf NOT IN (0, 1)) OR (ind_credf IS NOT NULL AND ind_credf NOT IN (0, 1)) OR (ind_credv IS NOT NULL AND ind_credv NOT IN (0, 1)) OR (ind_hipfix IS NOT NULL AND ind_hipfix NOT IN (0, 1)) OR (ind_hipmixt IS NOT NULL AND ind_hipmixt NOT IN (0, 1)) OR (ind_hipoteca IS NOT NULL AND ind_hipoteca NOT IN (0, 1)) OR (ind_hipvar IS NOT NULL AND ind_hipvar NOT IN (0, 1)) THEN 'indicador_invalido' END,
      CASE WHEN ind_cuentaexpansion IS NULL AND ind_cuentaexpansionnegocios IS NULL AND ind_cuentaexpansionpremium IS NULL AND ind_cuentaexperiencia IS NULL AND ind_cuentaprimera IS NULL AND ind_cuentaproyeccion IS NULL AND ind_cvautonomos IS NULL AND ind_cvdirect IS NULL AND ind_cvhabit IS NULL AND ind_cvjove IS NULL AND ind_cvjunior IS NULL AND ind_cvmas IS NULL AND ind_cvprestige IS NULL AND ind_cvsenior IS NULL AND ind_estalinv IS NULL AND ind_estalvi IS NULL AND ind_fi IS NULL AND ind_fialtent IS NULL AND ind_pp IS NULL AND ind_ppassoci IS NULL AND ind_ppemp IS NULL AND ind_pprest IS NULL AND ind_diposit IS NULL AND ind_bonsestruc IS NULL AND ind_cialp IS NULL AND ind_gransel IS NULL AND ind_rentvitindiv IS NULL AND ind_renttempind IS NULL AND ind_renttempcol IS NULL AND ind_vrdafix IS NULL AND ind_rfixaval IS NULL AND ind_asvidaestgarcol IS NULL AND ind_asvidaestulinkc IS NULL AND ind_restorvrf IS NULL AND ind_credf IS NULL AND ind_credv IS NULL AND ind_hipfix IS NULL AND ind_hipmixt IS NULL AND ind_hipoteca IS NULL AND ind_hipvar IS NULL THEN 'indicadores_nulos' END,
      CASE WHEN upper(regexp_replace(r.tipcart, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IS NOT NULL AND t.tipcart IS NULL THEN 'cartera_desconocida' END,
      CASE WHEN r.oficina IS NOT NULL AND o.oficina IS NULL THEN 'oficina_desconocida' END
    ], lambda x: x IS NOT NULL) AS motivos
  FROM (SELECT DISTINCT ON (archivo, fila) * FROM cartera) r
  LEFT JOIN oficinas o ON r.oficina = o.oficina
  LEFT JOIN tipos_cartera t ON upper(regexp_replace(r.tipcart, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = t.tipcart
) WHERE len(motivos) > 0
