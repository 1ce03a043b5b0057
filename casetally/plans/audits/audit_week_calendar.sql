WITH line AS (
    SELECT semana, semana_dia, fecha_venta AS day,
        isodow(date_trunc('year', fecha_venta)) AS new_year_weekday
    FROM dm_venta
),
counts AS (
    SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] AS "\0"
    FROM (
        SELECT semana = week(day) AS "semana=iso",
            semana = (dayofyear(day) + 6) // 7 AS "semana=from_january_1",
            semana = strftime(day, '%W')::INTEGER + (new_year_weekday <> 1)::INTEGER
                AS "semana=from_monday",
            semana = strftime(day, '%U')::INTEGER + (new_year_weekday <> 7)::INTEGER
                AS "semana=from_sunday",
            semana_dia = isodow(day) AS "semana_dia=monday_is_1",
            semana_dia = dayofweek(day) + 1 AS "semana_dia=sunday_is_1"
        FROM line
    )
)
SELECT split_part(test, '=', 1) AS column_name, split_part(test, '=', 2) AS reading,
    lines[1] AS compared_lines, lines[2] AS matching_lines,
    lines[2] / nullif(lines[1], 0) AS match_rate
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME test VALUE lines)
