SELECT
    CASE clase_venta
        WHEN 'ZPO6' THEN 'presale_exchange' WHEN 'ZPO7' THEN 'sale_exchange' ELSE 'gift'
    END AS document_class,
    cliente_id, mes, count(*) AS line_count, count(DISTINCT numero_documento_venta) AS documents,
    sum(hl) AS hl, sum(caja_fisica) AS caja_fisica, sum(gsi) AS gsi, sum(nr) AS nr
FROM dm_venta
WHERE indicadores_comerciales = 1 AND clase_venta IN ('ZPO1', 'ZPO3', 'ZPO6', 'ZPO7')
GROUP BY ALL
