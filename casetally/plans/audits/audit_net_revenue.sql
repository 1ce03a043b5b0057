SELECT mes, count(*) AS line_count, count(*) - count(gap) AS unchecked_lines,
    count(*) FILTER (abs(gap) > 0.01) AS mismatched_lines,
    coalesce(sum(gap) FILTER (abs(gap) > 0.01), 0) AS net_gap, max(abs(gap)) AS max_gap
FROM (SELECT mes, nr::DECIMAL(28, 4) - gsi - excise - descuento AS gap FROM dm_venta)
GROUP BY mes
