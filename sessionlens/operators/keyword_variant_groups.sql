-- Keywords differing only by case or surrounding white space.
WITH k AS (
    SELECT search_keyword AS keyword, count(*) AS n FROM visit_actions
    WHERE search_keyword IS NOT NULL AND search_keyword <> '' GROUP BY 1
)
SELECT lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS normal_form, list_sort(list(keyword)) AS variants,
       CAST(sum(n) AS BIGINT) AS searches
FROM k GROUP BY 1 HAVING count(*) >= 2
