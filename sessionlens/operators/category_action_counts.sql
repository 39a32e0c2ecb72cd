-- Clicks, orders and payments per category id.
WITH items AS (
    SELECT click_category_id AS id, 'c' AS tag FROM visit_actions WHERE click_category_id IS NOT NULL
    UNION ALL
    SELECT unnest(list_distinct(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)))) AS id, 'o' FROM visit_actions WHERE order_category_ids IS NOT NULL
    UNION ALL
    SELECT unnest(list_distinct(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)))) AS id, 'p' FROM visit_actions WHERE pay_category_ids IS NOT NULL
)
SELECT id AS category_id, count(*) FILTER (WHERE tag = 'c') AS click_count,
       count(*) FILTER (WHERE tag = 'o') AS order_count, count(*) FILTER (WHERE tag = 'p') AS pay_count
FROM items WHERE id IS NOT NULL GROUP BY id
