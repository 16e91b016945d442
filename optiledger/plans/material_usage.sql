-- Product links per material, 0 for unused materials.
SELECT m.material_id, m.material_name, COUNT(pm.id) AS usage_count
FROM materials m LEFT JOIN product_materials pm USING (material_id)
GROUP BY m.material_id, m.material_name
