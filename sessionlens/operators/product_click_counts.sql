-- Clicks and clicking sessions per product, with catalog name and decoded status.
WITH c AS (
    SELECT click_product_id AS product_id, count(*) AS clicks, count(DISTINCT session_id) AS sessions
    FROM visit_actions WHERE click_product_id IS NOT NULL GROUP BY 1
), p AS (
    SELECT product_id, product_name,
           CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT' THEN
               CASE WHEN json_type(extend_info, '$.product_status') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                         AND CAST(json_extract(extend_info, '$.product_status') AS DOUBLE) IN (0, 1)
                    THEN CAST(CAST(json_extract(extend_info, '$.product_status') AS DOUBLE) AS INTEGER)
                    WHEN json_type(extend_info, '$.product_status') = 'VARCHAR'
                         AND json_extract_string(extend_info, '$.product_status') IN ('0', '1')
                    THEN CAST(json_extract_string(extend_info, '$.product_status') AS INTEGER)
               END
           END AS product_status
    FROM products
)
SELECT c.product_id, c.clicks, c.sessions, p.product_name, p.product_status
FROM c LEFT JOIN p USING (product_id)
