-- Distinct users and sessions, and rows, per log date.
SELECT date, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions, count(*) AS actions
FROM visit_actions GROUP BY date
