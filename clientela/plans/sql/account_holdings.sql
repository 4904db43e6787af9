SELECT fecha_corte, id_cliente, ind_cuentaexpansion, ind_cuentaexpansionnegocios, ind_cuentaexpansionpremium,
  ind_cuentaexperiencia, ind_cuentaprimera, ind_cuentaproyeccion, ind_cvautonomos, ind_cvdirect, ind_cvhabit,
  ind_cvjove, ind_cvjunior, ind_cvmas, ind_cvprestige, ind_cvsenior, ind_estalinv, ind_estalvi,
  CAST(coalesce(list_sum([ind_cuentaexpansion, ind_cuentaexpansionnegocios, ind_cuentaexpansionpremium,
    ind_cuentaexperiencia, ind_cuentaprimera, ind_cuentaproyeccion]), 0) AS BIGINT) AS num_cuentas,
  CAST(coalesce(list_sum([ind_cvautonomos, ind_cvdirect, ind_cvhabit, ind_cvjove, ind_cvjunior, ind_cvmas,
    ind_cvprestige, ind_cvsenior]), 0) AS BIGINT) AS num_tarjetas,
  CAST(coalesce(list_sum([ind_asvidaestgarcol, ind_asvidaestulinkc, ind_restorvrf]), 0) AS BIGINT) AS num_proteccion,
  CAST(coalesce(list_sum([ind_credf, ind_credv, ind_hipfix, ind_hipmixt, ind_hipoteca, ind_hipvar]), 0) AS BIGINT)
    AS num_financiacion
FROM enriched
