-- Payments credited to the latest search of their session.
WITH kept AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE session_id IS NOT NULL) WHERE ts IS NOT NULL
), searches AS (
    SELECT session_id, ts, min(search_keyword) AS keyword FROM kept WHERE search_keyword <> '' GROUP BY 1, 2
), payments AS (
    SELECT session_id, ts FROM kept
    WHERE search_keyword IS NULL AND click_category_id IS NULL AND click_product_id IS NULL AND order_category_ids IS NULL
      AND order_product_ids IS NULL AND (pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL)
)
SELECT keyword, count(*) AS payments, count(DISTINCT p.session_id) AS sessions
FROM payments p ASOF LEFT JOIN searches s ON p.session_id = s.session_id AND p.ts >= s.ts
GROUP BY keyword
