-- Each user's distinct profile versions with the time they were valid.
WITH dated AS (
    SELECT user_id, username, name, age, professional, city, sex, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(updated_at, 1, 4) <> '0000' THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') END AS valid_from FROM profile_versions
), counted AS (
    SELECT * FROM dated WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY username DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST, professional DESC NULLS LAST, city DESC NULLS LAST, sex DESC NULLS LAST) = 1
), compared AS (
    SELECT *, row(username, name, age, professional, city, sex) AS fields, lag(row(username, name, age, professional, city, sex)) OVER w AS before, lag(valid_from) OVER w AS earlier
    FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
), history AS (
    SELECT user_id, username, name, age, professional, city, sex, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
    FROM compared WHERE earlier IS NULL OR fields IS DISTINCT FROM before
)
SELECT * FROM history
