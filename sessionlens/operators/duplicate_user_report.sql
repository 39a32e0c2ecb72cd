-- User ids on two or more profile rows, with their count of distinct rows.
WITH f AS (
    SELECT user_id, username, name, age, professional, city, sex, count(*) AS copies
    FROM user_profiles GROUP BY ALL
)
SELECT user_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM f WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(copies) >= 2
