SELECT numero_documento_venta, posicion_venta, mes, gsi, excise, descuento, nr,
    gsi::DECIMAL(28, 4) + excise + descuento AS expected_nr
FROM dm_venta
WHERE abs(nr - expected_nr) > 0.01
