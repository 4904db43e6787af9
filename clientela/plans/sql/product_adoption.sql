, cuts AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS corte_anterior FROM (SELECT DISTINCT fecha_corte FROM consolidated)),
agg AS (SELECT c.fecha_corte, count(*) AS comparados, [
  struct_pack(producto := 'ind_cuentaexpansion', contratados := CAST(count_if(c.ind_cuentaexpansion IS NOT DISTINCT FROM 1 AND p.ind_cuentaexpansion IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cuentaexpansion IS NOT DISTINCT FROM 1 AND c.ind_cuentaexpansion IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cuentaexpansionnegocios', contratados := CAST(count_if(c.ind_cuentaexpansionnegocios IS NOT DISTINCT FROM 1 AND p.ind_cuentaexpansionnegocios IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cuentaexpansionnegocios IS NOT DISTINCT FROM 1 AND c.ind_cuentaexpansionnegocios IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cuentaexpansionpremium', contratados := CAST(count_if(c.ind_cuentaexpansionpremium IS NOT DISTINCT FROM 1 AND p.ind_cuentaexpansionpremium IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cuentaexpansionpremium IS NOT DISTINCT FROM 1 AND c.ind_cuentaexpansionpremium IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cuentaexperiencia', contratados := CAST(count_if(c.ind_cuentaexperiencia IS NOT DISTINCT FROM 1 AND p.ind_cuentaexperiencia IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cuentaexperiencia IS NOT DISTINCT FROM 1 AND c.ind_cuentaexperiencia IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cuentaprimera', contratados := CAST(count_if(c.ind_cuentaprimera IS NOT DISTINCT FROM 1 AND p.ind_cuentaprimera IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cuentaprimera IS NOT DISTINCT FROM 1 AND c.ind_cuentaprimera IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cuentaproyeccion', contratados := CAST(count_if(c.ind_cuentaproyeccion IS NOT DISTINCT FROM 1 AND p.ind_cuentaproyeccion IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cuentaproyeccion IS NOT DISTINCT FROM 1 AND c.ind_cuentaproyeccion IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvautonomos', contratados := CAST(count_if(c.ind_cvautonomos IS NOT DISTINCT FROM 1 AND p.ind_cvautonomos IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvautonomos IS NOT DISTINCT FROM 1 AND c.ind_cvautonomos IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvdirect', contratados := CAST(count_if(c.ind_cvdirect IS NOT DISTINCT FROM 1 AND p.ind_cvdirect IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvdirect IS NOT DISTINCT FROM 1 AND c.ind_cvdirect IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvhabit', contratados := CAST(count_if(c.ind_cvhabit IS NOT DISTINCT FROM 1 AND p.ind_cvhabit IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvhabit IS NOT DISTINCT FROM 1 AND c.ind_cvhabit IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvjove', contratados := CAST(count_if(c.ind_cvjove IS NOT DISTINCT FROM 1 AND p.ind_cvjove IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvjove IS NOT DISTINCT FROM 1 AND c.ind_cvjove IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvjunior', contratados := CAST(count_if(c.ind_cvjunior IS NOT DISTINCT FROM 1 AND p.ind_cvjunior IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvjunior IS NOT DISTINCT FROM 1 AND c.ind_cvjunior IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvmas', contratados := CAST(count_if(c.ind_cvmas IS NOT DISTINCT FROM 1 AND p.ind_cvmas IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvmas IS NOT DISTINCT FROM 1 AND c.ind_cvmas IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvprestige', contratados := CAST(count_if(c.ind_cvprestige IS NOT DISTINCT FROM 1 AND p.ind_cvprestige IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvprestige IS NOT DISTINCT FROM 1 AND c.ind_cvprestige IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cvsenior', contratados := CAST(count_if(c.ind_cvsenior IS NOT DISTINCT FROM 1 AND p.ind_cvsenior IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cvsenior IS NOT DISTINCT FROM 1 AND c.ind_cvsenior IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_estalinv', contratados := CAST(count_if(c.ind_estalinv IS NOT DISTINCT FROM 1 AND p.ind_estalinv IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_estalinv IS NOT DISTINCT FROM 1 AND c.ind_estalinv IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_estalvi', contratados := CAST(count_if(c.ind_estalvi IS NOT DISTINCT FROM 1 AND p.ind_estalvi IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_estalvi IS NOT DISTINCT FROM 1 AND c.ind_estalvi IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_fi', contratados := CAST(count_if(c.ind_fi IS NOT DISTINCT FROM 1 AND p.ind_fi IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_fi IS NOT DISTINCT FROM 1 AND c.ind_fi IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_fialtent', contratados := CAST(count_if(c.ind_fialtent IS NOT DISTINCT FROM 1 AND p.ind_fialtent IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_fialtent IS NOT DISTINCT FROM 1 AND c.ind_fialtent IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_pp', contratados := CAST(count_if(c.ind_pp IS NOT DISTINCT FROM 1 AND p.ind_pp IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_pp IS NOT DISTINCT FROM 1 AND c.ind_pp IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_ppassoci', contratados := CAST(count_if(c.ind_ppassoci IS NOT DISTINCT FROM 1 AND p.ind_ppassoci IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_ppassoci IS NOT DISTINCT FROM 1 AND c.ind_ppassoci IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_ppemp', contratados := CAST(count_if(c.ind_ppemp IS NOT DISTINCT FROM 1 AND p.ind_ppemp IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_ppemp IS NOT DISTINCT FROM 1 AND c.ind_ppemp IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_pprest', contratados := CAST(count_if(c.ind_pprest IS NOT DISTINCT FROM 1 AND p.ind_pprest IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_pprest IS NOT DISTINCT FROM 1 AND c.ind_pprest IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_diposit', contratados := CAST(count_if(c.ind_diposit IS NOT DISTINCT FROM 1 AND p.ind_diposit IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_diposit IS NOT DISTINCT FROM 1 AND c.ind_diposit IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_bonsestruc', contratados := CAST(count_if(c.ind_bonsestruc IS NOT DISTINCT FROM 1 AND p.ind_bonsestruc IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_bonsestruc IS NOT DISTINCT FROM 1 AND c.ind_bonsestruc IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_cialp', contratados := CAST(count_if(c.ind_cialp IS NOT DISTINCT FROM 1 AND p.ind_cialp IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_cialp IS NOT DISTINCT FROM 1 AND c.ind_cialp IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_gransel', contratados := CAST(count_if(c.ind_gransel IS NOT DISTINCT FROM 1 AND p.ind_gransel IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_gransel IS NOT DISTINCT FROM 1 AND c.ind_gransel IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_rentvitindiv', contratados := CAST(count_if(c.ind_rentvitindiv IS NOT DISTINCT FROM 1 AND p.ind_rentvitindiv IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_rentvitindiv IS NOT DISTINCT FROM 1 AND c.ind_rentvitindiv IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_renttempind', contratados := CAST(count_if(c.ind_renttempind IS NOT DISTINCT FROM 1 AND p.ind_renttempind IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_renttempind IS NOT DISTINCT FROM 1 AND c.ind_renttempind IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_renttempcol', contratados := CAST(count_if(c.ind_renttempcol IS NOT DISTINCT FROM 1 AND p.ind_renttempcol IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_renttempcol IS NOT DISTINCT FROM 1 AND c.ind_renttempcol IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_vrdafix', contratados := CAST(count_if(c.ind_vrdafix IS NOT DISTINCT FROM 1 AND p.ind_vrdafix IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_vrdafix IS NOT DISTINCT FROM 1 AND c.ind_vrdafix IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_rfixaval', contratados := CAST(count_if(c.ind_rfixaval IS NOT DISTINCT FROM 1 AND p.ind_rfixaval IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_rfixaval IS NOT DISTINCT FROM 1 AND c.ind_rfixaval IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_asvidaestgarcol', contratados := CAST(count_if(c.ind_asvidaestgarcol IS NOT DISTINCT FROM 1 AND p.ind_asvidaestgarcol IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_asvidaestgarcol IS NOT DISTINCT FROM 1 AND c.ind_asvidaestgarcol IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_asvidaestulinkc', contratados := CAST(count_if(c.ind_asvidaestulinkc IS NOT DISTINCT FROM 1 AND p.ind_asvidaestulinkc IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_asvidaestulinkc IS NOT DISTINCT FROM 1 AND c.ind_asvidaestulinkc IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_restorvrf', contratados := CAST(count_if(c.ind_restorvrf IS NOT DISTINCT FROM 1 AND p.ind_restorvrf IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_restorvrf IS NOT DISTINCT FROM 1 AND c.ind_restorvrf IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_credf', contratados := CAST(count_if(c.ind_credf IS NOT DISTINCT FROM 1 AND p.ind_credf IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_credf IS NOT DISTINCT FROM 1 AND c.ind_credf IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_credv', contratados := CAST(count_if(c.ind_credv IS NOT DISTINCT FROM 1 AND p.ind_credv IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_credv IS NOT DISTINCT FROM 1 AND c.ind_credv IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_hipfix', contratados := CAST(count_if(c.ind_hipfix IS NOT DISTINCT FROM 1 AND p.ind_hipfix IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_hipfix IS NOT DISTINCT FROM 1 AND c.ind_hipfix IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_hipmixt', contratados := CAST(count_if(c.ind_hipmixt IS NOT DISTINCT FROM 1 AND p.ind_hipmixt IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_hipmixt IS NOT DISTINCT FROM 1 AND c.ind_hipmixt IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_hipoteca', contratados := CAST(count_if(c.ind_hipoteca IS NOT DISTINCT FROM 1 AND p.ind_hipoteca IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_hipoteca IS NOT DISTINCT FROM 1 AND c.ind_hipoteca IS DISTINCT FROM 1) AS BIGINT)),
  struct_pack(producto := 'ind_hipvar', contratados := CAST(count_if(c.ind_hipvar IS NOT DISTINCT FROM 1 AND p.ind_hipvar IS DISTINCT FROM 1) AS BIGINT), cancelados := CAST(count_if(p.ind_hipvar IS NOT DISTINCT FROM 1 AND c.ind_hipvar IS DISTINCT FROM 1) AS BIGINT))] AS e
  FROM consolidated c JOIN cuts USING (fecha_corte)
  JOIN consolidated p ON p.fecha_corte = cuts.corte_anterior AND p.id_cliente = c.id_cliente GROUP BY 1)
SELECT fecha_corte, u.e.producto AS producto, comparados, u.e.contratados AS contratados, u.e.cancelados AS cancelados
FROM (SELECT fecha_corte, comparados, unnest(e) AS e FROM agg) u
