SELECT id_cliente, fecha_corte, archivo, fila, primer_corte, num_cortes,
  fecha_corte = (SELECT max(fecha_corte) FROM consolidated) AS activo
FROM (SELECT id_cliente, fecha_corte, archivo, fila,
        min(fecha_corte) OVER (PARTITION BY id_cliente) AS primer_corte,
        count(DISTINCT fecha_corte) OVER (PARTITION BY id_cliente) AS num_cortes,
        row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_corte DESC) AS rn
      FROM consolidated) WHERE rn = 1
