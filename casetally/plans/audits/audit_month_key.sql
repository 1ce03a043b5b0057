SELECT mes, sale_month, (mes = sale_month) IS TRUE AS agrees, count(*) AS line_count,
    count(*) FILTER (anomes IS DISTINCT FROM sale_month) AS anomes_mismatches, sum(nr) AS nr
FROM (SELECT *, strftime(fecha_venta, '%Y%m') AS sale_month FROM dm_venta)
GROUP BY mes, sale_month
