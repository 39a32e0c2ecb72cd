-- The log without the erased users and without the rows of their sessions that name no user.
WITH own AS (SELECT session_id FROM visit_actions WHERE list_contains(:erased, user_id) AND session_id IS NOT NULL)
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids,
       order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM visit_actions
WHERE NOT coalesce(list_contains(:erased, user_id), false) AND NOT (user_id IS NULL AND coalesce(session_id IN (SELECT session_id FROM own), false))
