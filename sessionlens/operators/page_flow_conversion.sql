-- Visits of each page of the example flow and direct moves to the next page.
WITH kept AS (SELECT * FROM (SELECT session_id, page_id, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE session_id IS NOT NULL AND page_id IS NOT NULL) WHERE ts IS NOT NULL),
moves AS (
    SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS from_page, page_id AS to_page FROM kept
),
f AS (SELECT :flow AS l),
steps AS (SELECT CAST(i AS INTEGER) AS step, l[i] AS from_page, l[i + 1] AS to_page FROM f, range(1, len(l)) r(i)),
visits AS (SELECT page_id, count(*) AS visits FROM kept GROUP BY page_id),
m AS (SELECT from_page, to_page, count(*) AS moves FROM moves WHERE from_page IS NOT NULL GROUP BY 1, 2)
SELECT s.step, s.from_page, s.to_page, coalesce(v.visits, 0) AS visits, coalesce(m.moves, 0) AS moves,
       CASE WHEN coalesce(v.visits, 0) > 0 THEN coalesce(m.moves, 0) / v.visits END AS rate
FROM steps s LEFT JOIN visits v ON v.page_id = s.from_page
LEFT JOIN m ON m.from_page = s.from_page AND m.to_page = s.to_page
