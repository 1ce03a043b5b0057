SELECT material_id, nombre AS nombre_sku, count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr,
    min(fecha_venta) AS first_sale, max(fecha_venta) AS last_sale
FROM dm_venta
LEFT JOIN dm_material USING (material_id)
WHERE material_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM revenue_maestro_sku WHERE sku = material_id)
GROUP BY ALL
