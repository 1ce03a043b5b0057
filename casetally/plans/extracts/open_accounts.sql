WITH current_customer AS (
    SELECT * FROM dm_cliente
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
)
SELECT cliente_id, nombre, gerencia, centro, canal, estado, fecha_alta, fecha_baja
FROM current_customer
WHERE fecha_alta <= DATE '2026-12-31' AND coalesce(fecha_baja > DATE '2026-12-31', true)
