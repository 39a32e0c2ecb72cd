-- Every problem of every stored task that would make a run fail, select nothing or ignore a setting.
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
r AS (
    SELECT *, is_object AND start_date__ok AND end_date__ok AND start_age__ok AND end_age__ok AND professionals__ok AND cities__ok AND sex__ok AND keywords__ok AND category_ids__ok AS readable,
           count(*) OVER (PARTITION BY task_id) AS copies
    FROM raw
)
SELECT task_id, 'invalid_json' AS problem FROM r WHERE coalesce(NOT is_object, false)
UNION
SELECT task_id, 'not_array' AS problem FROM r WHERE coalesce(is_object AND NOT (start_date__ok AND end_date__ok AND start_age__ok AND end_age__ok AND professionals__ok AND cities__ok AND sex__ok AND keywords__ok AND category_ids__ok), false)
UNION
SELECT task_id, 'missing_date' AS problem FROM r WHERE coalesce(readable AND (start_date__first IS NULL OR end_date__first IS NULL), false)
UNION
SELECT task_id, 'bad_date' AS problem FROM r WHERE coalesce(readable AND ((start_date__first IS NOT NULL AND NOT (regexp_full_match(start_date__first, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date__first, '%Y-%m-%d') IS NOT NULL)) OR (end_date__first IS NOT NULL AND NOT (regexp_full_match(end_date__first, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date__first, '%Y-%m-%d') IS NOT NULL))), false)
UNION
SELECT task_id, 'end_before_start' AS problem FROM r WHERE coalesce(readable AND (regexp_full_match(start_date__first, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date__first, '%Y-%m-%d') IS NOT NULL) AND (regexp_full_match(end_date__first, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(end_date__first, '%Y-%m-%d') IS NOT NULL) AND CAST(end_date__first AS DATE) < CAST(start_date__first AS DATE), false)
UNION
SELECT task_id, 'bad_age' AS problem FROM r WHERE coalesce(readable AND start_age__first IS NOT NULL AND end_age__first IS NOT NULL AND NOT ((regexp_full_match(start_age__first, '[+-]?[0-9]+') AND TRY_CAST(start_age__first AS INTEGER) IS NOT NULL) AND (regexp_full_match(end_age__first, '[+-]?[0-9]+') AND TRY_CAST(end_age__first AS INTEGER) IS NOT NULL)), false)
UNION
SELECT task_id, 'reversed_age' AS problem FROM r WHERE coalesce(readable AND start_age__first IS NOT NULL AND end_age__first IS NOT NULL AND (regexp_full_match(start_age__first, '[+-]?[0-9]+') AND TRY_CAST(start_age__first AS INTEGER) IS NOT NULL) AND (regexp_full_match(end_age__first, '[+-]?[0-9]+') AND TRY_CAST(end_age__first AS INTEGER) IS NOT NULL) AND TRY_CAST(start_age__first AS INTEGER) > TRY_CAST(end_age__first AS INTEGER), false)
UNION
SELECT task_id, 'single_age_bound' AS problem FROM r WHERE coalesce(readable AND ((start_age__first IS NULL) <> (end_age__first IS NULL)), false)
UNION
SELECT task_id, 'empty_list' AS problem FROM r WHERE coalesce(readable AND ((professionals__first IS NOT NULL AND len(list_filter(string_split(professionals__first, ','), lambda t: t <> '')) = 0) OR (cities__first IS NOT NULL AND len(list_filter(string_split(cities__first, ','), lambda t: t <> '')) = 0) OR (keywords__first IS NOT NULL AND len(list_filter(string_split(keywords__first, ','), lambda t: t <> '')) = 0) OR (category_ids__first IS NOT NULL AND len(list_filter(string_split(category_ids__first, ','), lambda t: t <> '')) = 0)), false)
UNION
SELECT task_id, 'extra_elements' AS problem FROM r WHERE coalesce(readable AND (coalesce(start_date__len, 0) > 1 OR coalesce(end_date__len, 0) > 1 OR coalesce(start_age__len, 0) > 1 OR coalesce(end_age__len, 0) > 1 OR coalesce(professionals__len, 0) > 1 OR coalesce(cities__len, 0) > 1 OR coalesce(sex__len, 0) > 1 OR coalesce(keywords__len, 0) > 1 OR coalesce(category_ids__len, 0) > 1), false)
UNION
SELECT task_id, 'bad_category_id' AS problem FROM r WHERE coalesce(readable AND len(list_filter(list_filter(string_split(coalesce(category_ids__first, ''), ','), lambda t: t <> ''), lambda t: NOT regexp_full_match(t, '0|[1-9][0-9]*'))) > 0, false)
UNION
SELECT task_id, 'repeated_id' AS problem FROM r WHERE coalesce(copies > 1, false)
