SELECT strftime(fecha_venta, '%Y') AS ano, snap.cliente_id IS NOT NULL AS matched,
    snap.direccion, snap.gerencia, snap.zona_venta,
    count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr
FROM dm_venta AS line
LEFT JOIN (SELECT DISTINCT * FROM dm_cliente_mensual WHERE mes = '202606') AS snap
    ON snap.cliente_id = line.cliente_id
WHERE indicadores_comerciales = 1
GROUP BY ALL
