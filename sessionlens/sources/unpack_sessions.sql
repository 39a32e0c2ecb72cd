-- Typed session rows read back from exported key=value lines.
WITH l AS (SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '|') AS s FROM session_records),
u AS (
    SELECT nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'sessionid=[^=]+=*'))[1], '^sessionid=([^=]+)=*$', 1), 'null') AS session_id,
           CASE WHEN list_filter(s, lambda x: regexp_full_match(x, 'searchKeywords=[^=]+=*'))[1] IS NULL THEN []::VARCHAR[] ELSE list_filter(string_split(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'searchKeywords=[^=]+=*'))[1], '^searchKeywords=([^=]+)=*$', 1), 'null'), ','), lambda t: t <> '') END AS search_keywords,
           CASE WHEN list_filter(s, lambda x: regexp_full_match(x, 'clickCategoryIds=[^=]+=*'))[1] IS NULL THEN []::VARCHAR[] ELSE list_filter(string_split(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'clickCategoryIds=[^=]+=*'))[1], '^clickCategoryIds=([^=]+)=*$', 1), 'null'), ','), lambda t: t <> '') END AS cat_tokens,
           CASE WHEN regexp_full_match(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'visitLength=[^=]+=*'))[1], '^visitLength=([^=]+)=*$', 1), 'null'), '-?[0-9]+') THEN TRY_CAST(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'visitLength=[^=]+=*'))[1], '^visitLength=([^=]+)=*$', 1), 'null') AS BIGINT) END AS visit_length,
           CASE WHEN regexp_full_match(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'stepLength=[^=]+=*'))[1], '^stepLength=([^=]+)=*$', 1), 'null'), '-?[0-9]+') THEN TRY_CAST(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'stepLength=[^=]+=*'))[1], '^stepLength=([^=]+)=*$', 1), 'null') AS BIGINT) END AS step_length,
           CASE WHEN regexp_full_match(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'startTime=[^=]+=*'))[1], '^startTime=([^=]+)=*$', 1), 'null'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND substr(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'startTime=[^=]+=*'))[1], '^startTime=([^=]+)=*$', 1), 'null'), 1, 4) <> '0000' THEN try_strptime(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'startTime=[^=]+=*'))[1], '^startTime=([^=]+)=*$', 1), 'null'), '%Y-%m-%d %H:%M:%S') END AS start_time,
           CASE WHEN regexp_full_match(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'age=[^=]+=*'))[1], '^age=([^=]+)=*$', 1), 'null'), '-?[0-9]+') THEN TRY_CAST(nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'age=[^=]+=*'))[1], '^age=([^=]+)=*$', 1), 'null') AS INTEGER) END AS age,
           nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'professional=[^=]+=*'))[1], '^professional=([^=]+)=*$', 1), 'null') AS professional,
           nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'city=[^=]+=*'))[1], '^city=([^=]+)=*$', 1), 'null') AS city,
           nullif(regexp_extract(list_filter(s, lambda x: regexp_full_match(x, 'sex=[^=]+=*'))[1], '^sex=([^=]+)=*$', 1), 'null') AS sex
    FROM l
)
SELECT session_id, search_keywords,
       CASE WHEN len(list_filter(cat_tokens, lambda t: NOT regexp_full_match(t, '-?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL)) = 0
            THEN list_transform(cat_tokens, lambda t: CAST(t AS BIGINT)) END AS click_category_ids,
       visit_length, step_length, start_time, age, professional, city, sex
FROM u WHERE session_id IS NOT NULL
