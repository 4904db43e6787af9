SELECT b.fecha_corte, b.id_cliente, b.oficina, o.nombre, o.fecha_cierre
FROM consolidated b JOIN oficinas o ON b.oficina = o.oficina
WHERE o.fecha_cierre IS NOT NULL AND o.fecha_cierre <= b.fecha_corte
