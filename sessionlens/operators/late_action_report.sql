-- Rows whose log date differs from the UTC day of their action time.
WITH a AS (SELECT date, session_id, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS action_date FROM visit_actions)
SELECT date, action_date, CAST(CAST(date AS DATE) - action_date AS INTEGER) AS days_late, count(*) AS rows,
       count(DISTINCT session_id) AS sessions
FROM a WHERE action_date IS NOT NULL AND action_date <> CAST(date AS DATE)
GROUP BY date, action_date
