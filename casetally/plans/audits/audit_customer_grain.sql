WITH both_masters AS (
    SELECT 'dm_cliente' AS table_name, cliente_id, mes FROM dm_cliente
    UNION ALL
    SELECT 'dm_cliente_mensual', cliente_id, mes FROM dm_cliente_mensual
),
per_month AS (
    SELECT table_name, cliente_id, mes, count(*) AS copies FROM both_masters GROUP BY ALL
),
per_customer AS (
    SELECT table_name, cliente_id, sum(copies)::BIGINT AS own_rows, count(*) AS months,
        CASE WHEN max(copies) > 1 THEN 'duplicated' WHEN count(*) > 1 THEN 'history' ELSE 'single'
        END AS grain
    FROM per_month
    GROUP BY table_name, cliente_id
)
SELECT table_name, grain, count(*) AS customers, sum(own_rows)::BIGINT AS row_count,
    max(own_rows) AS max_rows, max(months) AS max_months
FROM per_customer
GROUP BY ALL
