SELECT * FROM dm_material
