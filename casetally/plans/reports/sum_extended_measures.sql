SELECT mes, direccion, estratificacion, count(*) AS line_count,
    sum(porte) AS porte, sum(vic) AS vic, sum(vlc) AS vlc, sum(maco) AS maco,
    sum(subtotal) AS subtotal, sum(valor_venta) AS valor_venta, sum(valor_neto) AS valor_neto,
    sum(isc) AS isc, sum(igv) AS igv, sum(total) AS total
FROM dm_venta
WHERE indicadores_comerciales = 1
GROUP BY ALL
