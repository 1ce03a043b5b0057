SELECT first_day, direccion, estratificacion, first_day + 6 AS last_day,
    count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr
FROM (SELECT *, fecha_venta - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day FROM dm_venta)
WHERE indicadores_comerciales = 1 AND fecha_venta IS NOT NULL
GROUP BY ALL
