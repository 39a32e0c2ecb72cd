-- Moves from one page to the next within sessions, ordered by time then page.
WITH kept AS (SELECT * FROM (SELECT session_id, page_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE session_id IS NOT NULL AND page_id IS NOT NULL) WHERE ts IS NOT NULL),
moves AS (
    SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS from_page, page_id AS to_page FROM kept
)
SELECT from_page, to_page, count(*) AS moves FROM moves WHERE from_page IS NOT NULL GROUP BY 1, 2
