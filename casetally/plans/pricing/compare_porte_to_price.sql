SELECT mes, direccion, material_id, count(*) AS line_count,
    count(*) - count(porte) AS lines_without_porte,
    sum(porte) AS porte, sum(caja_fisica) AS caja_fisica,
    sum(porte) / nullif(sum(caja_fisica), 0) AS porte_per_case,
    (sum(gsi) + sum(descuento)) / nullif(sum(caja_fisica), 0) AS ptr_final
FROM dm_venta
WHERE indicadores_comerciales = 1
GROUP BY ALL
