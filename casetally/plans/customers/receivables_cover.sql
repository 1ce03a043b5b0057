WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
account AS (
    SELECT gerencia, canal, coalesce(cxc_liq_perc, 0) + coalesce(cxc_envase, 0) AS owed,
        (
            SELECT coalesce(sum(total), 0) FROM dm_venta
            WHERE cliente_id = customer.cliente_id
              AND DATE '2027-01-15' - fecha_venta BETWEEN 0 AND 89
        ) AS recent
    FROM current_customer AS customer
)
SELECT gerencia, canal, count(*) FILTER (owed > 0) AS debtors, sum(owed) AS receivables,
    sum(if(recent > 0, 0, owed)) AS idle_receivables, sum(recent) AS billed,
    if(billed > 0, 90 * receivables / billed, NULL) AS days_outstanding
FROM account
GROUP BY gerencia, canal
