SELECT cliente_id, mes, min(mes) OVER (PARTITION BY cliente_id) AS first_mes,
    direccion, gerencia, zona_venta, centro, unidad_negocio_revenue_volumen_meta, canal, estado,
    fecha_alta, fecha_baja, linea_credito
FROM dm_cliente_mensual
QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY mes DESC) = 1
