SELECT line.mes, snap.cliente_id IS NOT NULL AS matched, snap.gerencia, snap.centro, snap.canal,
    count(*) AS line_count, count(DISTINCT line.cliente_id) AS customers,
    sum(hl) AS hl, sum(nr) AS nr
FROM dm_venta AS line
LEFT JOIN (SELECT DISTINCT * FROM dm_cliente_mensual) AS snap
    ON snap.cliente_id = line.cliente_id AND snap.mes = line.mes
WHERE indicadores_comerciales = 1
GROUP BY ALL
