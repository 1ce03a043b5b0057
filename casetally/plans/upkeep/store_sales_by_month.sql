SELECT nullif(mes, '') AS mes, count(*) AS line_count,
    count(DISTINCT numero_documento_venta) AS documents, sum(hl) AS hl, sum(nr) AS nr,
    max(fecha_carga) >= TIMESTAMP '2026-12-01' AS replaced
FROM dm_venta
GROUP BY ALL
