-- Sessions carrying two or more distinct user ids.
SELECT session_id, list_sort(list_distinct(list(user_id))) AS user_ids, count(*) AS step_length
FROM visit_actions WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
