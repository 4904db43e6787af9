SELECT fecha_corte, count(id_cliente) AS filas_con_id, count(DISTINCT id_cliente) AS clientes_distintos
FROM cartera GROUP BY 1
UNION ALL
SELECT NULL::DATE, count(id_cliente), count(DISTINCT id_cliente) FROM cartera
