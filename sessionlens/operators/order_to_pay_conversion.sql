-- Rows ordering and paying for each product, and the pay ratio.
WITH items AS (
    SELECT unnest(list_distinct(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)))) AS id, 'o' AS tag FROM visit_actions WHERE order_product_ids IS NOT NULL
    UNION ALL
    SELECT unnest(list_distinct(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)))) AS id, 'p' FROM visit_actions WHERE pay_product_ids IS NOT NULL
), c AS (
    SELECT id AS product_id, count(*) FILTER (WHERE tag = 'o') AS order_count,
           count(*) FILTER (WHERE tag = 'p') AS pay_count
    FROM items WHERE id IS NOT NULL GROUP BY id
)
SELECT product_id, order_count, pay_count,
       CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_ratio
FROM c
