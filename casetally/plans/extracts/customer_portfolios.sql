SELECT DISTINCT cliente_id, material_id
FROM dm_venta
WHERE indicadores_comerciales = 1 AND agrupador = 'Venta'
  AND cliente_id IS NOT NULL AND material_id IS NOT NULL
