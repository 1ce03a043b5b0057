WITH matched AS (
    SELECT 'dm_cliente' AS master, cliente_id AS id,
        (SELECT count(*) FROM dm_cliente WHERE cliente_id = line.cliente_id) AS matches
    FROM dm_venta AS line
    UNION ALL
    SELECT 'dm_material', material_id,
        (SELECT count(*) FROM dm_material WHERE material_id = line.material_id)
    FROM dm_venta AS line
    UNION ALL
    SELECT 'revenue_maestro_sku', material_id,
        (SELECT count(*) FROM revenue_maestro_sku WHERE sku = line.material_id)
    FROM dm_venta AS line
)
SELECT master, count(matches) AS line_count,
    count(matches) FILTER (id IS NULL) AS null_key_lines,
    count(id) FILTER (matches = 0) AS unmatched_lines,
    count(id) FILTER (matches = 1) AS single_lines,
    count(id) FILTER (matches > 1) AS multiplied_lines,
    coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS extra_rows
FROM (SELECT unnest(['dm_cliente', 'dm_material', 'revenue_maestro_sku']) AS master)
LEFT JOIN matched USING (master)
GROUP BY master
