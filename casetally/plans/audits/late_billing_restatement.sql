WITH line AS (
    SELECT *, fecha_carga::DATE > date_trunc('month', fecha_venta) + INTERVAL 1 MONTH AS late
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND fecha_venta IS NOT NULL
)
SELECT strftime(fecha_venta, '%Y%m') AS sale_month, direccion,
    count(*) AS line_count, count(*) FILTER (late) AS late_lines,
    coalesce(sum(nr) FILTER (NOT late), 0) AS nr_at_close,
    coalesce(sum(nr) FILTER (late), 0) AS late_nr, coalesce(sum(nr), 0) AS nr,
    max(fecha_carga::DATE - fecha_venta)::INTEGER AS max_delay_days
FROM line
GROUP BY ALL
