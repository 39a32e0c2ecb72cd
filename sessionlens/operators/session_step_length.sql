-- Action rows per session.
SELECT session_id, count(*) AS step_length FROM visit_actions WHERE session_id IS NOT NULL GROUP BY session_id
