WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
)
SELECT cliente_id, if(fecha_venta < fecha_alta, 'before_opening', 'after_closing') AS problem,
    count(*) AS line_count, min(fecha_venta) AS first_sale, max(fecha_venta) AS last_sale,
    sum(nr) AS nr
FROM dm_venta
JOIN current_customer USING (cliente_id)
WHERE fecha_venta < fecha_alta OR fecha_venta >= fecha_baja
GROUP BY ALL
