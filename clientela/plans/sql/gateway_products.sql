, gateway_counts AS (
  SELECT fecha_corte, count(*) AS m, [
    struct_pack(producto := 'ind_estalinv', titulares := CAST(count_if(ind_estalinv = 1) AS BIGINT)),
    struct_pack(producto := 'ind_fi', titulares := CAST(count_if(ind_fi = 1) AS BIGINT)),
    struct_pack(producto := 'ind_fialtent', titulares := CAST(count_if(ind_fialtent = 1) AS BIGINT)),
    struct_pack(producto := 'ind_pp', titulares := CAST(count_if(ind_pp = 1) AS BIGINT)),
    struct_pack(producto := 'ind_ppassoci', titulares := CAST(count_if(ind_ppassoci = 1) AS BIGINT)),
    struct_pack(producto := 'ind_ppemp', titulares := CAST(count_if(ind_ppemp = 1) AS BIGINT)),
    struct_pack(producto := 'ind_pprest', titulares := CAST(count_if(ind_pprest = 1) AS BIGINT)),
    struct_pack(producto := 'ind_diposit', titulares := CAST(count_if(ind_diposit = 1) AS BIGINT)),
    struct_pack(producto := 'ind_bonsestruc', titulares := CAST(count_if(ind_bonsestruc = 1) AS BIGINT)),
    struct_pack(producto := 'ind_cialp', titulares := CAST(count_if(ind_cialp = 1) AS BIGINT)),
    struct_pack(producto := 'ind_gransel', titulares := CAST(count_if(ind_gransel = 1) AS BIGINT)),
    struct_pack(producto := 'ind_rentvitindiv', titulares := CAST(count_if(ind_rentvitindiv = 1) AS BIGINT)),
    struct_pack(producto := 'ind_renttempind', titulares := CAST(count_if(ind_renttempind = 1) AS BIGINT)),
    struct_pack(producto := 'ind_renttempcol', titulares := CAST(count_if(ind_renttempcol = 1) AS BIGINT)),
    struct_pack(producto := 'ind_vrdafix', titulares := CAST(count_if(ind_vrdafix = 1) AS BIGINT)),
    struct_pack(producto := 'ind_rfixaval', titulares := CAST(count_if(ind_rfixaval = 1) AS BIGINT))] AS e
  FROM enriched WHERE segmento_edad = 'Joven (<=30)' AND tiene_inversion = 1 GROUP BY 1
)
SELECT fecha_corte, producto, titulares, m AS jovenes_inversores, titulares / m AS cuota,
  CAST(row_number() OVER (PARTITION BY fecha_corte ORDER BY titulares DESC, producto) AS INTEGER) AS posicion
FROM (SELECT fecha_corte, m, u.e.producto AS producto, u.e.titulares AS titulares
      FROM (SELECT fecha_corte, m, unnest(e) AS e FROM gateway_counts) u)
