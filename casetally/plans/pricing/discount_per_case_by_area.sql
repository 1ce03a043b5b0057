SELECT strftime(fecha_venta, '%Y') AS ano, gerencia, material_id, count(*) AS line_count,
    sum(caja_fisica) AS caja_fisica, sum(descuento) AS descuento,
    sum(descuento) / nullif(sum(caja_fisica), 0) AS discount_per_case
FROM dm_venta
WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
GROUP BY ALL
