-- Searches, sessions and users per exact keyword.
SELECT search_keyword AS keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users
FROM visit_actions WHERE search_keyword IS NOT NULL AND search_keyword <> '' GROUP BY 1
