SELECT u.fecha_corte, u.oficina, o.zona, u.e.familia AS familia, u.clientes, u.e.titulares AS titulares,
  u.e.titulares / u.clientes AS tasa
FROM (SELECT fecha_corte, oficina, count(*) AS clientes, unnest([
    struct_pack(familia := 'cuenta', titulares := CAST(count_if((coalesce(ind_cuentaexpansion = 1, false) OR coalesce(ind_cuentaexpansionnegocios = 1, false) OR coalesce(ind_cuentaexpansionpremium = 1, false) OR coalesce(ind_cuentaexperiencia = 1, false) OR coalesce(ind_cuentaprimera = 1, false) OR coalesce(ind_cuentaproyeccion = 1, false))) AS BIGINT)),
    struct_pack(familia := 'tarjeta', titulares := CAST(count_if((coalesce(ind_cvautonomos = 1, false) OR coalesce(ind_cvdirect = 1, false) OR coalesce(ind_cvhabit = 1, false) OR coalesce(ind_cvjove = 1, false) OR coalesce(ind_cvjunior = 1, false) OR coalesce(ind_cvmas = 1, false) OR coalesce(ind_cvprestige = 1, false) OR coalesce(ind_cvsenior = 1, false))) AS BIGINT)),
    struct_pack(familia := 'inversion', titulares := CAST(count_if((coalesce(ind_estalinv = 1, false) OR coalesce(ind_fi = 1, false) OR coalesce(ind_fialtent = 1, false) OR coalesce(ind_pp = 1, false) OR coalesce(ind_ppassoci = 1, false) OR coalesce(ind_ppemp = 1, false) OR coalesce(ind_pprest = 1, false) OR coalesce(ind_diposit = 1, false) OR coalesce(ind_bonsestruc = 1, false) OR coalesce(ind_cialp = 1, false) OR coalesce(ind_gransel = 1, false) OR coalesce(ind_rentvitindiv = 1, false) OR coalesce(ind_renttempind = 1, false) OR coalesce(ind_renttempcol = 1, false) OR coalesce(ind_vrdafix = 1, false) OR coalesce(ind_rfixaval = 1, false))) AS BIGINT)),
    struct_pack(familia := 'ahorro', titulares := CAST(count_if((coalesce(ind_estalvi = 1, false))) AS BIGINT)),
    struct_pack(familia := 'proteccion', titulares := CAST(count_if((coalesce(ind_asvidaestgarcol = 1, false) OR coalesce(ind_asvidaestulinkc = 1, false) OR coalesce(ind_restorvrf = 1, false))) AS BIGINT)),
    struct_pack(familia := 'financiacion', titulares := CAST(count_if((coalesce(ind_credf = 1, false) OR coalesce(ind_credv = 1, false) OR coalesce(ind_hipfix = 1, false) OR coalesce(ind_hipmixt = 1, false) OR coalesce(ind_hipoteca = 1, false) OR coalesce(ind_hipvar = 1, false))) AS BIGINT))]) AS e FROM enriched GROUP BY 1, 2) u
LEFT JOIN oficinas o ON u.oficina = o.oficina
