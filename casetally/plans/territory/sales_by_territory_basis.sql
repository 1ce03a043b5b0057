WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
line AS (SELECT * FROM dm_venta WHERE indicadores_comerciales = 1),
attributed AS (
    SELECT 'at_sale' AS basis, mes, direccion, gerencia, hl, nr FROM line
    UNION ALL
    SELECT 'historia', mes, direccion_historia, gerencia_historia, hl, nr FROM line
    UNION ALL
    SELECT 'venta', mes, direccion_venta, gerencia_venta, hl, nr FROM line
    UNION ALL
    SELECT 'current', line.mes, customer.direccion, customer.gerencia, hl, nr
    FROM line LEFT JOIN current_customer AS customer USING (cliente_id)
)
SELECT basis, mes, direccion, gerencia, count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr
FROM attributed
GROUP BY ALL
