-- Sessions with over ten steps a minute or a keyword of over a hundred characters.
WITH per_session AS (
    SELECT session_id, min(user_id) AS user_id, count(*) AS step_length, date_diff('second', min(ts), max(ts)) AS seconds,
           CAST(coalesce(max(length(search_keyword)), 0) AS INTEGER) AS longest_keyword
    FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE session_id IS NOT NULL)
    GROUP BY session_id
), bots AS (
    SELECT session_id, user_id, step_length, step_length / (greatest(seconds, 60) / 60) AS steps_per_minute, longest_keyword
    FROM (SELECT * FROM per_session WHERE seconds IS NOT NULL)
    UNION ALL
    SELECT session_id, user_id, step_length, NULL, longest_keyword FROM per_session WHERE seconds IS NULL
)
SELECT * FROM bots WHERE steps_per_minute > 10 OR longest_keyword > 100
