SELECT fecha_corte, count(antig) AS n, avg(antig) AS antig_media, min(antig) AS antig_minima, max(antig) AS antig_maxima
FROM consolidated WHERE antig IS DISTINCT FROM 9999 GROUP BY 1
