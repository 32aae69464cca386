WITH RECURSIVE pairs AS (
    SELECT assembly_id, component_id, sum(quantity)::BIGINT AS quantity
    FROM (SELECT DISTINCT * FROM assembly_links)
    WHERE assembly_id IS NOT NULL AND valid_from <= '2024-06-30' AND (valid_to IS NULL OR valid_to > '2024-06-30')
    GROUP BY ALL
), reached(product_id, assembly_id, depth) USING KEY (product_id, assembly_id) AS (
    SELECT DISTINCT assembly_id, assembly_id, 1 FROM pairs WHERE assembly_id NOT IN (SELECT component_id FROM pairs)
    UNION ALL
    SELECT DISTINCT product_id, component_id, depth + 1
    FROM reached JOIN pairs USING (assembly_id)
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached known
                      WHERE known.product_id = reached.product_id AND known.assembly_id = pairs.component_id)
)
SELECT product_id, assembly_id, component_id, quantity, depth FROM reached JOIN pairs USING (assembly_id)
