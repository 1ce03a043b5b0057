WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
placed AS (
    SELECT strftime(fecha_venta, '%Y') AS ano, unnest([0, 1, 2, 3, 4]) AS depth,
        customer.direccion, customer.gerencia, supervisor, vendedor, cliente_id, hl, nr
    FROM dm_venta AS line
    LEFT JOIN current_customer AS customer USING (cliente_id)
    WHERE line.indicadores_comerciales = 1
)
SELECT ano, depth,
    if(depth >= 1, direccion, NULL) AS direccion, if(depth >= 2, gerencia, NULL) AS gerencia,
    if(depth >= 3, supervisor, NULL) AS supervisor, if(depth >= 4, vendedor, NULL) AS vendedor,
    count(*) AS line_count, count(DISTINCT cliente_id) AS customers, sum(hl) AS hl, sum(nr) AS nr
FROM placed
GROUP BY ALL
