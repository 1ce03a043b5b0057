WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
)
SELECT strftime(fecha_venta, '%Y') AS ano,
    line.gerencia AS from_gerencia, customer.gerencia AS to_gerencia,
    count(DISTINCT cliente_id) AS customers, count(*) AS line_count, sum(hl) AS hl, sum(nr) AS nr
FROM dm_venta AS line
JOIN current_customer AS customer USING (cliente_id)
WHERE line.indicadores_comerciales = 1 AND line.gerencia IS DISTINCT FROM customer.gerencia
GROUP BY ALL
