-- Rows and sessions per UTC hour of valid action time and kind.
WITH a AS (SELECT session_id, CASE WHEN search_keyword IS NOT NULL THEN 'search' WHEN click_category_id IS NOT NULL OR click_product_id IS NOT NULL THEN 'click' WHEN order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL THEN 'order' WHEN pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL THEN 'pay' ELSE 'view' END AS kind, date_trunc('hour', CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END) AS hour FROM visit_actions)
SELECT hour, kind, count(*) AS actions, count(DISTINCT session_id) AS sessions
FROM a WHERE hour IS NOT NULL GROUP BY hour, kind
