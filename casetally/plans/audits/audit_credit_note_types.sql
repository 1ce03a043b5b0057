WITH classed AS (
    SELECT *,
        CASE
            WHEN clase_venta = 'ZPP1' THEN 'presale'
            WHEN clase_venta = 'ZPP3' THEN 'sales_order'
            WHEN clase_venta IN ('ZPO1', 'ZPO3') THEN 'gift'
            WHEN clase_venta = 'ZPO6' THEN 'presale_exchange'
            WHEN clase_venta = 'ZPO7' THEN 'sale_exchange'
            WHEN clase_venta IN ('ZPPV', 'ZPOB') THEN 'office_order'
            WHEN clase_venta = 'ZPP5' THEN 'edi'
            WHEN clase_venta IN ('ZPD1', 'ZPD3', 'ZPD5', 'ZPD6', 'BKNC', 'ZPDF', 'ZPDB')
                THEN 'credit_note'
            ELSE 'unknown'
        END AS document_class
    FROM dm_venta
)
SELECT clase_venta, document_class, agrupador, count(*) AS line_count,
    count(DISTINCT numero_documento_venta) AS documents, sum(hl) AS hl, sum(nr) AS nr
FROM classed
WHERE (document_class = 'credit_note' AND agrupador IS DISTINCT FROM 'Nota De Crédito')
   OR (document_class <> 'credit_note' AND agrupador = 'Nota De Crédito')
GROUP BY ALL
