-- Sessions whose valid action times fall on two or more UTC days.
WITH a AS (SELECT session_id, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day FROM visit_actions WHERE session_id IS NOT NULL)
SELECT session_id, min(day) AS first_day, max(day) AS last_day, CAST(count(DISTINCT day) AS INTEGER) AS days,
       count(*) AS step_length
FROM a GROUP BY session_id HAVING count(DISTINCT day) >= 2
