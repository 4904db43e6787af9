SELECT p.fecha_corte, p.codigo, t.descripcion, p.clientes, p.n, p.media, p.minimo, p.p25, p.p50, p.p75, p.maximo
FROM (SELECT fecha_corte, upper(regexp_replace(tipcart, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS codigo, count(*) AS clientes, count(totalpasta) AS n, avg(totalpasta) AS media,
        min(totalpasta) AS minimo, quantile_cont(totalpasta, 0.25) AS p25, quantile_cont(totalpasta, 0.5) AS p50,
        quantile_cont(totalpasta, 0.75) AS p75, max(totalpasta) AS maximo
      FROM enriched GROUP BY ALL) p
LEFT JOIN tipos_cartera t ON p.codigo = t.tipcart
