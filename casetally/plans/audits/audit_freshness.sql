SELECT direccion, max(fecha_venta) FILTER (fecha_venta < DATE '2027-01-16') AS latest_sale,
    (DATE '2027-01-15' - latest_sale)::INTEGER AS lag_days, (lag_days = 0) IS TRUE AS fresh,
    count(*) FILTER (fecha_venta >= DATE '2027-01-16') AS future_lines,
    count(*) - count(fecha_venta) AS undated_lines
FROM dm_venta
GROUP BY direccion
