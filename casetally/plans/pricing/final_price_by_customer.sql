SELECT strftime(fecha_venta, '%Y') AS ano, cliente_id, estratificacion, count(*) AS line_count,
    sum(caja_fisica) AS caja_fisica, sum(gsi) AS gsi, sum(descuento) AS descuento,
    (sum(gsi) + sum(descuento)) / nullif(sum(caja_fisica), 0) AS ptr_final
FROM dm_venta
WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
GROUP BY ALL
