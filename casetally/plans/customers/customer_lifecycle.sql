WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
),
bought AS (
    SELECT cliente_id, list(DISTINCT year(fecha_venta) * 12 + month(fecha_venta) - 1) AS months
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
      AND cliente_id IS NOT NULL AND fecha_venta IS NOT NULL
    GROUP BY cliente_id
),
calendar AS (
    SELECT *, unnest(generate_series(list_min(months), max(list_max(months)) OVER ())) AS number
    FROM bought
),
state AS (
    SELECT cliente_id, printf('%04d%02d', number // 12, number % 12 + 1) AS sale_month,
        number = list_min(months) AS first_time, list_contains(months, number) AS buys,
        list_contains(months, number - 1) AS bought_before
    FROM calendar
)
SELECT sale_month, canal, count(*) FILTER (first_time) AS new_customers,
    count(*) FILTER (buys AND bought_before) AS retained_customers,
    count(*) FILTER (buys AND NOT bought_before AND NOT first_time) AS returning_customers,
    count(*) FILTER (NOT buys) AS lapsed_customers
FROM state
LEFT JOIN current_customer USING (cliente_id)
WHERE buys OR bought_before
GROUP BY ALL
