WITH compared AS (
    SELECT material_id, hl, nr,
        line.estratificacion AS line_category, product.estratificacion AS material_category,
        (SELECT min(categoria) FROM revenue_maestro_sku WHERE sku = material_id) AS sku_category
    FROM dm_venta AS line
    LEFT JOIN dm_material AS product USING (material_id)
    WHERE material_id IS NOT NULL
)
SELECT material_id, line_category, material_category, sku_category,
    if(line_category <> material_category OR line_category <> sku_category
        OR material_category <> sku_category, 'conflict', 'missing') AS problem,
    count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr
FROM compared
WHERE (line_category = material_category AND line_category = sku_category) IS NOT TRUE
GROUP BY ALL
