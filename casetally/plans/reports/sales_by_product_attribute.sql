WITH classes AS (
    SELECT sku AS material_id, min(COLUMNS(* EXCLUDE sku)) FROM revenue_maestro_sku GROUP BY sku
),
described AS (
    SELECT mes, hl, caja_fisica, nr,
        familia, tipo_envase, ms_ss, price_segment_obppc, innovacion, agrupador_c_nc, premium_inno
    FROM dm_venta
    LEFT JOIN dm_material USING (material_id)
    LEFT JOIN classes USING (material_id)
    WHERE indicadores_comerciales = 1
)
SELECT attribute, attribute_value, mes, count(*) AS line_count,
    sum(hl) AS hl, sum(caja_fisica) AS caja_fisica, sum(nr) AS nr
FROM described UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute
    IN (familia, tipo_envase, ms_ss, price_segment_obppc, innovacion, agrupador_c_nc, premium_inno)
)
GROUP BY ALL
