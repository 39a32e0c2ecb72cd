-- Per UTC day: first-time users and returning users.
WITH d AS (
    SELECT DISTINCT user_id, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day FROM visit_actions WHERE user_id IS NOT NULL
), v AS (SELECT * FROM d WHERE day IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM v GROUP BY user_id)
SELECT v.day, count(*) FILTER (WHERE v.day = f.first_day) AS new_users,
       count(*) FILTER (WHERE v.day > f.first_day) AS returning_users
FROM v JOIN f USING (user_id) GROUP BY v.day
