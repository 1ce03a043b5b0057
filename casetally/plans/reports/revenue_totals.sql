SELECT mes, direccion, estratificacion,
    sum(gsi) AS "GSI", sum(excise) AS "EXCISE", sum(descuento) AS "DSCTO", sum(nr) AS "NR"
FROM dm_venta
WHERE indicadores_comerciales = 1
GROUP BY ALL
