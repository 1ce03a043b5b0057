SELECT 'dm_venta' AS table_name, numero_documento_venta AS key_id, posicion_venta,
    count(*) AS row_count, count(DISTINCT line) AS versions
FROM dm_venta AS line
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'revenue_maestro_sku', sku, NULL, count(*), count(DISTINCT classes)
FROM revenue_maestro_sku AS classes
GROUP BY sku
HAVING count(*) > 1
