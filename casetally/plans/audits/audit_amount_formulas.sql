WITH counts AS (
    SELECT [count(COLUMNS(*)), count(nullif(abs(COLUMNS(*)) <= 0.01, false))] AS "\0"
    FROM (
        SELECT descuento - descuento_canal - descuento_promocion - descuento_combo
                AS "descuento=descuento_canal + descuento_promocion + descuento_combo",
            gsi - ptr::DECIMAL(28, 4) * caja_fisica AS "gsi=ptr * caja_fisica",
            maco - nr - vic - vlc AS "maco=nr + vic + vlc",
            maco - nr - vic - vlc + porte AS "maco=nr + vic + vlc - porte",
            subtotal - gsi AS "subtotal=gsi",
            valor_venta - gsi - descuento AS "valor_venta=gsi + descuento",
            valor_neto - nr AS "valor_neto=nr",
            isc + excise AS "isc=-excise",
            total - valor_venta - igv AS "total=valor_venta + igv",
            total - valor_venta - igv - porte AS "total=valor_venta + igv + porte"
        FROM dm_venta
    )
)
SELECT split_part(formula, '=', 1) AS column_name, split_part(formula, '=', 2) AS reading,
    lines[1] AS compared_lines, lines[2] AS matching_lines,
    lines[2] / nullif(lines[1], 0) AS match_rate
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME formula VALUE lines)
