SELECT fecha_corte, num_prod_inversion, tiene_inversion, count(*) AS clientes
FROM enriched WHERE segmento_edad = 'Joven (<=30)' GROUP BY ALL
