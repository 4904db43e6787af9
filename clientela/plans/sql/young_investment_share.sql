SELECT fecha_corte, tiene_inversion, clientes, round_even(clientes / sum(clientes) OVER (PARTITION BY fecha_corte), 3) AS cuota
FROM (SELECT fecha_corte, tiene_inversion, count(*) AS clientes FROM enriched WHERE segmento_edad = 'Joven (<=30)' GROUP BY 1, 2)
