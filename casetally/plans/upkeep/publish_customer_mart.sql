WITH master AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
official AS (SELECT * FROM dm_venta WHERE indicadores_comerciales = 1),
main_products AS (
    SELECT cliente_id, material_id AS main_material_id
    FROM official
    WHERE material_id IS NOT NULL
    GROUP BY cliente_id, material_id
    QUALIFY row_number() OVER (
        PARTITION BY cliente_id ORDER BY coalesce(sum(nr), 0) DESC, material_id
    ) = 1
)
SELECT cliente_id, master.mes IS NOT NULL AS in_master, nombre, master.gerencia, canal,
    count(DISTINCT numero_documento_venta) AS documents,
    min(fecha_venta) AS first_sale, max(fecha_venta) AS last_sale,
    coalesce(sum(hl), 0) AS hl, coalesce(sum(nr), 0) AS nr,
    coalesce(sum(nr) FILTER (official.gerencia <> master.gerencia), 0) AS nr_elsewhere,
    main_material_id
FROM (SELECT cliente_id FROM dm_venta UNION SELECT cliente_id FROM master)
LEFT JOIN master USING (cliente_id)
LEFT JOIN official USING (cliente_id)
LEFT JOIN main_products USING (cliente_id)
WHERE cliente_id IS NOT NULL
GROUP BY ALL
