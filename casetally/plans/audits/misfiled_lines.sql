SELECT numero_documento_venta, posicion_venta, fecha_venta, mes,
    strftime(fecha_venta, '%Y%m') AS sale_month, fecha_carga, nr
FROM dm_venta
WHERE sale_month <> coalesce(mes, '')
