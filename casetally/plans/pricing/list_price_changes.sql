WITH day_price AS (
    SELECT material_id, direccion, fecha_venta, ptr
    FROM dm_venta
    WHERE indicadores_comerciales = 1 AND agrupador = 'Venta' AND ptr > 0
      AND material_id IS NOT NULL AND direccion IS NOT NULL AND fecha_venta IS NOT NULL
    GROUP BY material_id, direccion, fecha_venta, ptr
    QUALIFY row_number() OVER (
        PARTITION BY material_id, direccion, fecha_venta ORDER BY count(*) DESC, ptr DESC
    ) = 1
)
SELECT today.material_id, today.direccion, today.fecha_venta, earlier.fecha_venta AS previous_date,
    earlier.ptr AS old_ptr, today.ptr AS new_ptr,
    (today.ptr - earlier.ptr) / earlier.ptr AS change_rate
FROM day_price AS today
ASOF JOIN day_price AS earlier
    ON today.material_id = earlier.material_id AND today.direccion = earlier.direccion
    AND today.fecha_venta > earlier.fecha_venta
WHERE today.ptr <> earlier.ptr
