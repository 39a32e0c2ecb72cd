-- Per user: sessions, rows by kind, first and last valid action time.
WITH a AS (SELECT user_id, session_id, CASE WHEN search_keyword IS NOT NULL THEN 'search' WHEN click_category_id IS NOT NULL OR click_product_id IS NOT NULL THEN 'click' WHEN order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL THEN 'order' WHEN pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL THEN 'pay' ELSE 'view' END AS kind, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE user_id IS NOT NULL)
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS actions,
       count(*) FILTER (WHERE kind = 'search') AS searches, count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
       min(ts) AS first_time, max(ts) AS last_time
FROM a GROUP BY user_id
