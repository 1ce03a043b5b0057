SELECT mes, indicadores_comerciales, agrupador, estado_venta, count(*) AS line_count,
    count(DISTINCT cliente_id) AS customers, sum(hl) AS hl, sum(gsi) AS gsi, sum(nr) AS nr
FROM dm_venta
WHERE indicadores_comerciales IS DISTINCT FROM 1
GROUP BY ALL
