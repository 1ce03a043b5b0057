WITH line AS (
    SELECT material_id, cliente_id, hl,
        min(fecha_venta) OVER (PARTITION BY material_id) AS launch_date,
        ((fecha_venta - launch_date) // 28)::INTEGER AS period_number
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND fecha_venta IS NOT NULL
      AND material_id IN (SELECT sku FROM revenue_maestro_sku WHERE innovacion = 'Si')
),
reached AS (
    SELECT *,
        count(DISTINCT cliente_id) OVER to_date AS buyers_so_far,
        count(DISTINCT cliente_id) OVER (to_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS buyers_before
    FROM line
    WINDOW to_date AS (PARTITION BY material_id ORDER BY period_number)
)
SELECT material_id, period_number, launch_date, sum(hl) AS hl, count(DISTINCT cliente_id) AS buyers,
    buyers_so_far - buyers_before AS new_buyers, buyers_so_far
FROM reached
GROUP BY ALL
