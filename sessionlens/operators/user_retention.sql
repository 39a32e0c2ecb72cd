-- Users first seen on a day who come back so many days later.
WITH days AS (
    SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM (SELECT user_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE user_id IS NOT NULL) WHERE ts IS NOT NULL
), firsts AS (
    SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id
), cohorts AS (
    SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, cohort_users, count(*) AS users, count(*) / cohort_users AS share
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY 1, 2, 3
