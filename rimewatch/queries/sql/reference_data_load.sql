SELECT
    'product' AS entity, product_code AS entity_key, product_code,
    if(temp_min_c < temp_max_c, 'loaded', 'bad_range') AS outcome
FROM products
UNION ALL
SELECT
    'batch', batch_id, product_code,
    CASE WHEN temp_min_c IS NULL THEN 'unknown_product' WHEN temp_min_c < temp_max_c THEN 'loaded'
        ELSE 'rejected_product' END
FROM batches
LEFT JOIN products USING (product_code)
