SELECT nullif(mes, '') AS mes, count(*) AS line_count,
    count(*) FILTER (mes IS DISTINCT FROM strftime(fecha_venta, '%Y%m')) AS misfiled_lines,
    min(fecha_venta) AS first_day, max(fecha_venta) AS last_day, sum(hl) AS hl, sum(nr) AS nr
FROM dm_venta
WHERE fecha_venta BETWEEN '2026-07-01' AND '2026-09-30'
GROUP BY 1
