SELECT count(*) AS total_filas
FROM (SELECT DISTINCT cliente_id, material_id, mes FROM dm_venta WHERE indicadores_comerciales = 1)
