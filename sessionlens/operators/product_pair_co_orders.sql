-- Order rows holding both products of a pair.
WITH s AS (
    SELECT list_sort(list_filter(list_distinct(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS BIGINT))), lambda x: x IS NOT NULL)) AS ids
    FROM visit_actions WHERE order_product_ids IS NOT NULL
)
SELECT ids[i] AS product_a, ids[j] AS product_b, count(*) AS orders
FROM s, range(1, len(ids) + 1) r1(i), range(1, len(ids) + 1) r2(j)
WHERE i < j
GROUP BY 1, 2
