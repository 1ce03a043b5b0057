SELECT mes, material_id, count(*) AS line_count, sum(caja_fisica) AS caja_fisica, sum(gsi) AS gsi,
    sum(gsi) / nullif(sum(caja_fisica), 0) AS ptr_base
FROM dm_venta
WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
GROUP BY ALL
