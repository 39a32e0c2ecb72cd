-- Rows, sessions and users per log date and action kind.
SELECT date, CASE WHEN search_keyword IS NOT NULL THEN 'search' WHEN click_category_id IS NOT NULL OR click_product_id IS NOT NULL THEN 'click' WHEN order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL THEN 'order' WHEN pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL THEN 'pay' ELSE 'view' END AS kind, count(*) AS actions, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users
FROM visit_actions GROUP BY 1, 2
