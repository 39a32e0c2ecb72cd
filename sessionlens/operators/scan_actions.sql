-- Every action row, declared columns in order.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
       click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM visit_actions
