-- Rows, sessions and users per request city id.
SELECT city_id, count(*) AS actions, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM visit_actions GROUP BY city_id
