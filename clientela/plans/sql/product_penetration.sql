, penetration_counts AS (
  SELECT fecha_corte, count(DISTINCT id_cliente) AS clientes, [
    struct_pack(tipo_cuenta := 'ind_cuentaexpansion', cantidad := CAST(count_if(ind_cuentaexpansion = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cuentaexpansionnegocios', cantidad := CAST(count_if(ind_cuentaexpansionnegocios = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cuentaexpansionpremium', cantidad := CAST(count_if(ind_cuentaexpansionpremium = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cuentaexperiencia', cantidad := CAST(count_if(ind_cuentaexperiencia = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cuentaprimera', cantidad := CAST(count_if(ind_cuentaprimera = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cuentaproyeccion', cantidad := CAST(count_if(ind_cuentaproyeccion = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvautonomos', cantidad := CAST(count_if(ind_cvautonomos = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvdirect', cantidad := CAST(count_if(ind_cvdirect = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvhabit', cantidad := CAST(count_if(ind_cvhabit = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvjove', cantidad := CAST(count_if(ind_cvjove = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvjunior', cantidad := CAST(count_if(ind_cvjunior = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvmas', cantidad := CAST(count_if(ind_cvmas = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvprestige', cantidad := CAST(count_if(ind_cvprestige = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_cvsenior', cantidad := CAST(count_if(ind_cvsenior = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_estalinv', cantidad := CAST(count_if(ind_estalinv = 1) AS BIGINT)),
    struct_pack(tipo_cuenta := 'ind_estalvi', cantidad := CAST(count_if(ind_estalvi = 1) AS BIGINT))] AS e FROM enriched GROUP BY 1
), penetration_long AS (
  SELECT fecha_corte, clientes, u.e.tipo_cuenta AS tipo_cuenta, u.e.cantidad AS cantidad
  FROM (SELECT fecha_corte, clientes, unnest(e) AS e FROM penetration_counts) u
)
SELECT fecha_corte, tipo_cuenta, cantidad,
  printf('%.2f', coalesce(CASE WHEN clientes > 0 THEN cantidad * 100.0 / clientes END, 0.0)) || '%' AS porcentaje,
  CAST(row_number() OVER (PARTITION BY fecha_corte ORDER BY cantidad DESC, tipo_cuenta) AS INTEGER) AS posicion
FROM penetration_long
