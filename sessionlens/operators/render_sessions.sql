-- One key=value line per enriched session profile.
WITH profiles AS (
    SELECT session_id,
           min(user_id) AS user_id,
           coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
           coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
           CAST(date_diff('second', min(ts), max(ts)) AS BIGINT) AS visit_length,
           count(*) AS step_length,
           min(ts) AS start_time
    FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(action_time, 1, 4) <> '0000' THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM visit_actions WHERE session_id IS NOT NULL)
    GROUP BY session_id
), enriched AS (
    SELECT p.session_id, p.user_id, p.search_keywords, p.click_category_ids, p.visit_length,
           p.step_length, p.start_time, u.age, u.professional, u.city, u.sex
    FROM profiles p JOIN user_profiles u ON p.user_id = u.user_id
)
SELECT 'sessionid=' || coalesce(session_id, 'null')
    || '|searchKeywords=' || array_to_string(search_keywords, ',')
    || '|clickCategoryIds=' || array_to_string(click_category_ids, ',')
    || '|visitLength=' || coalesce(CAST(visit_length AS VARCHAR), 'null')
    || '|stepLength=' || coalesce(CAST(step_length AS VARCHAR), 'null')
    || '|startTime=' || coalesce(strftime(start_time, '%Y-%m-%d %H:%M:%S'), 'null')
    || '|age=' || coalesce(CAST(age AS VARCHAR), 'null')
    || '|professional=' || coalesce(professional, 'null')
    || '|city=' || coalesce(city, 'null')
    || '|sex=' || coalesce(sex, 'null') AS line
FROM enriched
