SELECT * FROM hit_variants WHERE response_id IN (SELECT response_id FROM calls WHERE recency = 1)
