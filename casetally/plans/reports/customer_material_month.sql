SELECT cliente_id, material_id, mes,
    count(*) AS line_count, count(DISTINCT numero_documento_venta) AS documents,
    sum(hl) AS hl, sum(caja_fisica) AS caja_fisica, sum(caja_equivalente) AS caja_equivalente,
    sum(gsi) AS gsi, sum(excise) AS excise, sum(descuento) AS descuento, sum(nr) AS nr
FROM dm_venta
WHERE indicadores_comerciales = 1
GROUP BY ALL
