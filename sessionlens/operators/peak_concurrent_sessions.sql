-- The most sessions open in one second of each hour: counted at the start of every session and hour.
WITH spans AS (
    SELECT min(ts) AS first, max(ts) AS last FROM (SELECT session_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE session_id IS NOT NULL)
    GROUP BY session_id HAVING min(ts) IS NOT NULL
), hours AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('hour', first), last, INTERVAL 1 HOUR)) AS hour FROM spans
), moments AS (
    SELECT first AS t FROM spans UNION SELECT hour FROM hours
), counted AS (
    SELECT t, count(*) AS open FROM moments JOIN spans ON t BETWEEN first AND last GROUP BY t
)
SELECT date_trunc('hour', t) AS hour, max(open) AS peak_sessions, arg_max(t, (open, -epoch(t))) AS peak_time FROM counted GROUP BY 1
