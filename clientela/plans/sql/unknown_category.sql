SELECT fecha_corte, v.columna, v.valor, count(*) AS filas
FROM consolidated, LATERAL (VALUES
    ('jubilados', coalesce(CAST(jubilados AS VARCHAR), 'Desconocido')),
    ('entre18_45', coalesce(CAST(entre18_45 AS VARCHAR), 'Desconocido')),
    ('entre46_65', coalesce(CAST(entre46_65 AS VARCHAR), 'Desconocido')),
    ('tipofamilia', coalesce(CAST(tipofamilia AS VARCHAR), 'Desconocido')),
    ('menores18', coalesce(CAST(menores18 AS VARCHAR), 'Desconocido')),
    ('miembrosfamilia', coalesce(CAST(miembrosfamilia AS VARCHAR), 'Desconocido'))) AS v(columna, valor)
GROUP BY ALL
