-- Each user's actions parted at pauses of over 30 minutes.
WITH kept AS (
    SELECT * FROM (SELECT user_id, session_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE user_id IS NOT NULL) WHERE ts IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) <= 1800 THEN 0 ELSE 1 END AS starts FROM kept
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit_number FROM marked
)
SELECT user_id, CAST(visit_number AS INTEGER) AS visit_number, min(ts) AS start_time, max(ts) AS end_time, count(*) AS actions,
       count(DISTINCT session_id) AS sessions
FROM numbered GROUP BY user_id, visit_number
