-- Share of every runnable task's selected sessions in each visit-length and step-count range.
WITH raw AS (
    SELECT task_id, is_object,
           (json_type(j, '$.startDate') IS NULL OR (json_type(j, '$.startDate') = 'ARRAY' AND len(list_filter(json_type(j, '$.startDate[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS start_date__ok,
           (json_type(j, '$.endDate') IS NULL OR (json_type(j, '$.endDate') = 'ARRAY' AND len(list_filter(json_type(j, '$.endDate[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS end_date__ok,
           (json_type(j, '$.startAge') IS NULL OR (json_type(j, '$.startAge') = 'ARRAY' AND len(list_filter(json_type(j, '$.startAge[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS start_age__ok,
           (json_type(j, '$.endAge') IS NULL OR (json_type(j, '$.endAge') = 'ARRAY' AND len(list_filter(json_type(j, '$.endAge[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS end_age__ok,
           (json_type(j, '$.professionals') IS NULL OR (json_type(j, '$.professionals') = 'ARRAY' AND len(list_filter(json_type(j, '$.professionals[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS professionals__ok,
           (json_type(j, '$.cities') IS NULL OR (json_type(j, '$.cities') = 'ARRAY' AND len(list_filter(json_type(j, '$.cities[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS cities__ok,
           (json_type(j, '$.sex') IS NULL OR (json_type(j, '$.sex') = 'ARRAY' AND len(list_filter(json_type(j, '$.sex[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS sex__ok,
           (json_type(j, '$.keywords') IS NULL OR (json_type(j, '$.keywords') = 'ARRAY' AND len(list_filter(json_type(j, '$.keywords[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS keywords__ok,
           (json_type(j, '$.categoryIds') IS NULL OR (json_type(j, '$.categoryIds') = 'ARRAY' AND len(list_filter(json_type(j, '$.categoryIds[*]'), lambda x: x <> 'VARCHAR')) = 0)) AS category_ids__ok,
           nullif(json_extract_string(j, '$.startDate[0]'), '') AS start_date__first,
           nullif(json_extract_string(j, '$.endDate[0]'), '') AS end_date__first,
           nullif(json_extract_string(j, '$.startAge[0]'), '') AS start_age__first,
           nullif(json_extract_string(j, '$.endAge[0]'), '') AS end_age__first,
           nullif(json_extract_string(j, '$.professionals[0]'), '') AS professionals__first,
           nullif(json_extract_string(j, '$.cities[0]'), '') AS cities__first,
           nullif(json_extract_string(j, '$.sex[0]'), '') AS sex__first,
           nullif(json_extract_string(j, '$.keywords[0]'), '') AS keywords__first,
           nullif(json_extract_string(j, '$.categoryIds[0]'), '') AS category_ids__first,
           CASE WHEN json_type(j, '$.startDate') = 'ARRAY' THEN json_array_length(j, '$.startDate') END AS start_date__len,
           CASE WHEN json_type(j, '$.endDate') = 'ARRAY' THEN json_array_length(j, '$.endDate') END AS end_date__len,
           CASE WHEN json_type(j, '$.startAge') = 'ARRAY' THEN json_array_length(j, '$.startAge') END AS start_age__len,
           CASE WHEN json_type(j, '$.endAge') = 'ARRAY' THEN json_array_length(j, '$.endAge') END AS end_age__len,
           CASE WHEN json_type(j, '$.professionals') = 'ARRAY' THEN json_array_length(j, '$.professionals') END AS professionals__len,
           CASE WHEN json_type(j, '$.cities') = 'ARRAY' THEN json_array_length(j, '$.cities') END AS cities__len,
           CASE WHEN json_type(j, '$.sex') = 'ARRAY' THEN json_array_length(j, '$.sex') END AS sex__len,
           CASE WHEN json_type(j, '$.keywords') = 'ARRAY' THEN json_array_length(j, '$.keywords') END AS keywords__len,
           CASE WHEN json_type(j, '$.categoryIds') = 'ARRAY' THEN json_array_length(j, '$.categoryIds') END AS category_ids__len
    FROM (
        SELECT task_id, coalesce(json_type(s) = 'OBJECT', false) AS is_object,
               CASE WHEN coalesce(json_type(s) = 'OBJECT', false) THEN s ELSE '{}' END AS j
        FROM (SELECT task_id, CASE WHEN json_valid(task_param) THEN task_param ELSE 'null' END AS s FROM tasks)
    )
), decoded AS (
    SELECT *, CASE WHEN valid THEN start_date__first END AS start_date,
           CASE WHEN valid THEN end_date__first END AS end_date,
           CASE WHEN valid THEN start_age__first END AS start_age,
           CASE WHEN valid THEN end_age__first END AS end_age,
           CASE WHEN valid THEN list_filter(string_split(professionals__first, ','), lambda t: t <> '') END AS professionals,
           CASE WHEN valid THEN list_filter(string_split(cities__first, ','), lambda t: t <> '') END AS cities,
           CASE WHEN valid THEN sex__first END AS sex,
           CASE WHEN valid THEN list_filter(string_split(keywords__first, ','), lambda t: t <> '') END AS keywords,
           CASE WHEN valid THEN list_filter(string_split(category_ids__first, ','), lambda t: t <> '') END AS category_ids
    FROM (SELECT *, is_object AND start_date__ok AND end_date__ok AND start_age__ok AND end_age__ok AND professionals__ok AND cities__ok AND sex__ok AND keywords__ok AND category_ids__ok AS valid FROM raw)
),
runnable AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY task_id) AS copies FROM decoded)
    WHERE copies = 1 AND valid AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL)
      AND (start_age IS NULL OR end_age IS NULL OR ((regexp_full_match(start_age, '[+-]?[0-9]+') AND TRY_CAST(start_age AS INTEGER) IS NOT NULL) AND (regexp_full_match(end_age, '[+-]?[0-9]+') AND TRY_CAST(end_age AS INTEGER) IS NOT NULL)))
),
in_range AS (SELECT r.task_id, v.* FROM visit_actions v JOIN runnable r ON v.date >= r.start_date AND v.date <= r.end_date),
profiles AS (
    SELECT task_id, session_id,
           min(user_id) AS user_id,
           coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
           coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
           CAST(date_diff('second', min(ts), max(ts)) AS BIGINT) AS visit_length,
           count(*) AS step_length,
           min(ts) AS start_time
    FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM in_range WHERE session_id IS NOT NULL)
    GROUP BY task_id, session_id
),
enriched AS (
    SELECT p.task_id, p.session_id, p.user_id, p.search_keywords, p.click_category_ids, p.visit_length,
           p.step_length, p.start_time, u.age, u.professional, u.city, u.sex
    FROM profiles p JOIN user_profiles u ON p.user_id = u.user_id
),
checked AS (SELECT e.*, r.* EXCLUDE (task_id, sex) , r.sex AS p_sex FROM enriched e JOIN runnable r USING (task_id)),
selected AS (SELECT * FROM checked WHERE (NOT (start_age IS NOT NULL AND end_age IS NOT NULL) OR coalesce(age BETWEEN TRY_CAST(start_age AS INTEGER) AND TRY_CAST(end_age AS INTEGER), false)) AND (NOT (professionals IS NOT NULL) OR coalesce(len(list_intersect(string_split(professional, ','), professionals)) > 0, false)) AND (NOT (cities IS NOT NULL) OR coalesce(len(list_intersect(string_split(city, ','), cities)) > 0, false)) AND (NOT (p_sex IS NOT NULL) OR coalesce(sex = p_sex, false)) AND (NOT (keywords IS NOT NULL) OR coalesce(len(list_intersect(flatten(list_transform(search_keywords, lambda k: string_split(k, ','))), keywords)) > 0, false)) AND (NOT (category_ids IS NOT NULL) OR coalesce(len(list_intersect(list_transform(click_category_ids, lambda c: CAST(c AS VARCHAR)), category_ids)) > 0, false))),
b AS (
SELECT task_id, 'visit_length' AS measure, '1s_3s' AS bucket, 1 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '4s_6s' AS bucket, 2 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '7s_9s' AS bucket, 3 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '10s_30s' AS bucket, 4 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '30s_60s' AS bucket, 5 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '1m_3m' AS bucket, 6 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '3m_10m' AS bucket, 7 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '10m_30m' AS bucket, 8 AS bucket_order, count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '30m' AS bucket, 9 AS bucket_order, count(*) FILTER (WHERE visit_length >= 1801) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, '0s' AS bucket, 10 AS bucket_order, count(*) FILTER (WHERE visit_length = 0) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'visit_length' AS measure, 'unknown' AS bucket, 11 AS bucket_order, count(*) FILTER (WHERE visit_length IS NULL) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'step_length' AS measure, '1_3' AS bucket, 1 AS bucket_order, count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'step_length' AS measure, '4_6' AS bucket, 2 AS bucket_order, count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'step_length' AS measure, '7_9' AS bucket, 3 AS bucket_order, count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'step_length' AS measure, '10_30' AS bucket, 4 AS bucket_order, count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'step_length' AS measure, '30_60' AS bucket, 5 AS bucket_order, count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) AS sessions, count(*) AS n FROM selected GROUP BY task_id
UNION ALL
SELECT task_id, 'step_length' AS measure, '60' AS bucket, 6 AS bucket_order, count(*) FILTER (WHERE step_length >= 61) AS sessions, count(*) AS n FROM selected GROUP BY task_id
)
SELECT task_id, measure, bucket, CAST(bucket_order AS INTEGER) AS bucket_order, sessions, sessions / n AS share FROM b
