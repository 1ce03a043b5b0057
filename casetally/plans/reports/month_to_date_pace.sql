WITH sums AS (
    SELECT direccion, gerencia, estratificacion,
        coalesce(sum(hl) FILTER (year(fecha_venta) = 2027), 0) AS hl_to_date,
        coalesce(sum(hl) FILTER (year(fecha_venta) = 2026 AND day(fecha_venta) <= 15), 0)
            AS last_year_to_date,
        coalesce(sum(hl) FILTER (year(fecha_venta) = 2026), 0) AS last_year_month
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND month(fecha_venta) = 1
      AND fecha_venta BETWEEN DATE '2026-01-01' AND DATE '2027-01-15'
    GROUP BY ALL
)
SELECT *, if(last_year_to_date > 0, hl_to_date / last_year_to_date - 1, NULL) AS growth,
    if(last_year_to_date > 0, hl_to_date / last_year_to_date * last_year_month, NULL)
        AS projected_hl
FROM sums
