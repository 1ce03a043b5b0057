WITH priced AS (
    SELECT material_id, mes, (gsi + descuento) / caja_fisica AS price
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND caja_fisica > 0
)
SELECT material_id, mes, count(*) AS line_count, min(price) AS min_price,
    quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.9) AS p90, max(price) AS max_price
FROM priced
WHERE price IS NOT NULL
GROUP BY ALL
