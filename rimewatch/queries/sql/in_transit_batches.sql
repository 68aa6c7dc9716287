SELECT batch_id, product_code, product_name, temp_min_c, temp_max_c, expiry_date
FROM batches
JOIN products USING (product_code)
WHERE status = 'IN_TRANSIT'
