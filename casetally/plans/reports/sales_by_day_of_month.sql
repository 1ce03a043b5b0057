SELECT strftime(fecha_venta, '%d') AS dia, direccion, estratificacion,
    count(*) AS line_count, sum(hl) AS hl, sum(caja_fisica) AS caja_fisica, sum(nr) AS nr
FROM dm_venta
WHERE indicadores_comerciales = 1
GROUP BY ALL
