-- Sessions reaching each shopping stage and their share of all sessions.
WITH s AS (
    SELECT session_id, bool_or(k = 'search') AS s, bool_or(k = 'click') AS c, bool_or(k = 'order') AS o,
           bool_or(k = 'pay') AS p
    FROM (SELECT session_id, CASE WHEN search_keyword IS NOT NULL THEN 'search' WHEN click_category_id IS NOT NULL OR click_product_id IS NOT NULL THEN 'click' WHEN order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL THEN 'order' WHEN pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL THEN 'pay' ELSE 'view' END AS k FROM visit_actions WHERE session_id IS NOT NULL)
    GROUP BY session_id
), t AS (
    SELECT count(*) AS n_all, count(*) FILTER (WHERE s) AS searched, count(*) FILTER (WHERE c) AS clicked,
           count(*) FILTER (WHERE o) AS ordered, count(*) FILTER (WHERE p) AS paid,
           count(*) FILTER (WHERE c AND o AND p) AS cop
    FROM s
)
SELECT stage, sessions, sessions / n_all AS share FROM (
    SELECT 'all' AS stage, n_all AS sessions, n_all FROM t UNION ALL
    SELECT 'searched', searched, n_all FROM t UNION ALL
    SELECT 'clicked', clicked, n_all FROM t UNION ALL
    SELECT 'ordered', ordered, n_all FROM t UNION ALL
    SELECT 'paid', paid, n_all FROM t UNION ALL
    SELECT 'clicked_ordered_paid', cop, n_all FROM t
)
