SELECT fecha_corte, id_cliente, oficina, antig, edad, segmento_edad FROM enriched
WHERE coalesce(ind_cuentaexpansion, 0) + coalesce(ind_cuentaexpansionnegocios, 0) + coalesce(ind_cuentaexpansionpremium, 0) + coalesce(ind_cuentaexperiencia, 0) + coalesce(ind_cuentaprimera, 0) + coalesce(ind_cuentaproyeccion, 0) + coalesce(ind_cvautonomos, 0) + coalesce(ind_cvdirect, 0) + coalesce(ind_cvhabit, 0) + coalesce(ind_cvjove, 0) + coalesce(ind_cvjunior, 0) + coalesce(ind_cvmas, 0) + coalesce(ind_cvprestige, 0) + coalesce(ind_cvsenior, 0) + coalesce(ind_estalinv, 0) + coalesce(ind_estalvi, 0) + coalesce(ind_fi, 0) + coalesce(ind_fialtent, 0) + coalesce(ind_pp, 0) + coalesce(ind_ppassoci, 0) + coalesce(ind_ppemp, 0) + coalesce(ind_pprest, 0) + coalesce(ind_diposit, 0) + coalesce(ind_bonsestruc, 0) + coalesce(ind_cialp, 0) + coalesce(ind_gransel, 0) + coalesce(ind_rentvitindiv, 0) + coalesce(ind_renttempind, 0) + coalesce(ind_renttempcol, 0) + coalesce(ind_vrdafix, 0) + coalesce(ind_rfixaval, 0) + coalesce(ind_asvidaestgarcol, 0) + coalesce(ind_asvidaestulinkc, 0) + coalesce(ind_restorvrf, 0) + coalesce(ind_credf, 0) + coalesce(ind_credv, 0) + coalesce(ind_hipfix, 0) + coalesce(ind_hipmixt, 0) + coalesce(ind_hipoteca, 0) + coalesce(ind_hipvar, 0) = 0 AND totalpasta = 0
