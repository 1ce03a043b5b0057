WITH brand AS (
    SELECT sku AS material_id, min(marca) AS marca FROM revenue_maestro_sku GROUP BY sku
),
line AS (
    SELECT direccion, marca, year(fecha_venta) AS year, month(fecha_venta) AS month_number, hl
    FROM dm_venta
    LEFT JOIN brand USING (material_id)
    WHERE indicadores_comerciales = 1 AND year(fecha_venta) IN (2025, 2026)
),
padded AS (
    SELECT * FROM line
    UNION ALL
    SELECT direccion, marca, NULL, unnest(generate_series(1, 12)), NULL
    FROM (SELECT DISTINCT direccion, marca FROM line)
),
monthly AS (
    SELECT direccion, marca, month_number::INTEGER AS month_number,
        coalesce(sum(hl) FILTER (year = 2025), 0) AS hl_2025,
        coalesce(sum(hl) FILTER (year = 2026), 0) AS hl_2026
    FROM padded
    GROUP BY ALL
)
SELECT *, sum(hl_2025) OVER to_date AS ytd_2025, sum(hl_2026) OVER to_date AS ytd_2026,
    if(hl_2025 > 0, (hl_2026 - hl_2025) / hl_2025, NULL) AS growth,
    if(ytd_2025 > 0, (ytd_2026 - ytd_2025) / ytd_2025, NULL) AS ytd_growth
FROM monthly
WINDOW to_date AS (PARTITION BY direccion, marca ORDER BY month_number)
