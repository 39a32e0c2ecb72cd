-- The product catalog with its status decoded from the JSON extra info.
SELECT product_id, product_name, CASE WHEN json_type(s) = 'OBJECT' THEN
               CASE WHEN json_type(s, '$.product_status') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                         AND CAST(json_extract(s, '$.product_status') AS DOUBLE) IN (0, 1)
                    THEN CAST(CAST(json_extract(s, '$.product_status') AS DOUBLE) AS INTEGER)
                    WHEN json_type(s, '$.product_status') = 'VARCHAR'
                         AND json_extract_string(s, '$.product_status') IN ('0', '1')
                    THEN CAST(json_extract_string(s, '$.product_status') AS INTEGER)
               END
           END AS product_status
FROM (SELECT *, CASE WHEN json_valid(extend_info) THEN extend_info ELSE 'null' END AS s FROM products)
