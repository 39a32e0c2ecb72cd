-- Products whose latest order by a user has no payment at or after it.
WITH kept AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE user_id IS NOT NULL) WHERE ts IS NOT NULL
), ordered AS (
    SELECT user_id, id AS product_id, max(ts) AS ordered_at
    FROM (SELECT user_id, ts, unnest(list_distinct(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_full_match(t, '-?[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)))) AS id FROM kept) WHERE id IS NOT NULL GROUP BY 1, 2
), paid AS (
    SELECT user_id, ts, unnest(list_distinct(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_full_match(t, '-?[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)))) AS product_id FROM kept
)
SELECT o.user_id, o.product_id, p.product_name, o.ordered_at
FROM ordered o LEFT JOIN products p USING (product_id)
WHERE NOT EXISTS (SELECT 1 FROM paid x WHERE x.user_id = o.user_id AND x.product_id = o.product_id AND x.ts >= o.ordered_at)
