SELECT mes, direccion, material_id,
    coalesce(sum(hl) FILTER (agrupador = 'Venta'), 0) AS sales_hl,
    coalesce(sum(hl) FILTER (agrupador <> 'Venta'), 0) AS credit_hl,
    coalesce(sum(hl), 0) AS net_hl,
    coalesce(sum(nr) FILTER (agrupador = 'Venta'), 0) AS sales_nr,
    coalesce(sum(nr) FILTER (agrupador <> 'Venta'), 0) AS credit_nr,
    coalesce(sum(nr), 0) AS net_nr
FROM dm_venta
WHERE indicadores_comerciales = 1 AND agrupador IN ('Venta', 'Nota De Crédito')
GROUP BY ALL
