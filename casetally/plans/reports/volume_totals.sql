SELECT mes, direccion, estratificacion,
    sum(hl) AS "HL", sum(caja_fisica) AS "CF", sum(caja_equivalente) AS "CE"
FROM dm_venta
WHERE indicadores_comerciales = 1
GROUP BY ALL
