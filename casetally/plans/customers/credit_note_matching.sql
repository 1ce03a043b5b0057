SELECT note.numero_documento_venta, note.posicion_venta, note.cliente_id, note.material_id,
    note.fecha_venta, note.nr, sale_document, sale_date,
    (note.fecha_venta - sale_date)::INTEGER AS days_after_sale
FROM dm_venta AS note
LEFT JOIN LATERAL (
    SELECT sale.numero_documento_venta AS sale_document, sale.fecha_venta AS sale_date
    FROM dm_venta AS sale
    WHERE sale.indicadores_comerciales = 1 AND sale.agrupador = 'Venta'
      AND sale.cliente_id = note.cliente_id AND sale.material_id = note.material_id
      AND note.fecha_venta - sale.fecha_venta BETWEEN 0 AND 90
    QUALIFY row_number() OVER (ORDER BY sale_date DESC, sale_document DESC) = 1
) ON true
WHERE note.indicadores_comerciales = 1 AND note.agrupador = 'Nota De Crédito'
