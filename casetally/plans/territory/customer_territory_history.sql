WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY cliente_id ORDER BY mes)
        - row_number() OVER (PARTITION BY cliente_id, direccion, gerencia, zona_venta ORDER BY mes)
            AS island
    FROM (SELECT DISTINCT * FROM dm_cliente_mensual)
),
periods AS (
    SELECT cliente_id, direccion, gerencia, zona_venta, island,
        min(mes) AS valid_from, count(*) AS snapshots
    FROM islands
    GROUP BY ALL
)
SELECT cliente_id, valid_from, lead(valid_from) OVER in_order AS valid_to,
    (row_number() OVER in_order)::INTEGER AS period_number,
    direccion, gerencia, zona_venta, snapshots
FROM periods
WINDOW in_order AS (PARTITION BY cliente_id ORDER BY valid_from)
