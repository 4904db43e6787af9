SELECT fecha_corte, u.e.indicador AS indicador, u.e.total AS total
FROM (SELECT fecha_corte, unnest([
    struct_pack(indicador := 'ind_cuentaexpansion', total := CAST(coalesce(sum(ind_cuentaexpansion), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cuentaexpansionnegocios', total := CAST(coalesce(sum(ind_cuentaexpansionnegocios), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cuentaexpansionpremium', total := CAST(coalesce(sum(ind_cuentaexpansionpremium), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cuentaexperiencia', total := CAST(coalesce(sum(ind_cuentaexperiencia), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cuentaprimera', total := CAST(coalesce(sum(ind_cuentaprimera), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cuentaproyeccion', total := CAST(coalesce(sum(ind_cuentaproyeccion), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvautonomos', total := CAST(coalesce(sum(ind_cvautonomos), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvdirect', total := CAST(coalesce(sum(ind_cvdirect), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvhabit', total := CAST(coalesce(sum(ind_cvhabit), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvjove', total := CAST(coalesce(sum(ind_cvjove), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvjunior', total := CAST(coalesce(sum(ind_cvjunior), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvmas', total := CAST(coalesce(sum(ind_cvmas), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvprestige', total := CAST(coalesce(sum(ind_cvprestige), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_cvsenior', total := CAST(coalesce(sum(ind_cvsenior), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_estalinv', total := CAST(coalesce(sum(ind_estalinv), 0) AS BIGINT)),
    struct_pack(indicador := 'ind_estalvi', total := CAST(coalesce(sum(ind_estalvi), 0) AS BIGINT))]) AS e FROM enriched GROUP BY 1) u
