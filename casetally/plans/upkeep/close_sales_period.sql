WITH judged AS (
    SELECT mes, direccion, hl, nr,
        CASE
            WHEN cliente_id IS NULL OR material_id IS NULL OR fecha_venta IS NULL OR nr IS NULL
                THEN 'incomplete'
            WHEN strftime(fecha_venta, '%Y%m') <> mes THEN 'wrong_month'
            WHEN cliente_id NOT IN (SELECT cliente_id FROM dm_cliente) THEN 'unknown_customer'
            WHEN material_id NOT IN (SELECT material_id FROM dm_material) THEN 'unknown_product'
            WHEN abs(gsi::DECIMAL(28, 4) + excise + descuento - nr) > 0.01 THEN 'bad_revenue'
            ELSE 'ok'
        END AS status
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND mes BETWEEN '202601' AND '202612'
),
months AS (
    SELECT mes, 100 * count(*) FILTER (status = 'ok') >= 94 * count(*) AS published
    FROM judged
    GROUP BY mes
)
SELECT mes, direccion, status, count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr, published
FROM judged
JOIN months USING (mes)
GROUP BY ALL
