-- uses: page_items
-- Every field of every listed object and of the objects in its lists, read in all four ways.
WITH own AS (
    SELECT page_id, item_pos, '' AS list_name, 0 AS place, e.key, e.value AS token
    FROM page_items, json_each(item) e WHERE json_type(item) = 'OBJECT'),
lists AS (
    SELECT page_id, item_pos, lower(replace(key, '_', '')) AS list_name,
           CASE WHEN json_type(token) = 'OBJECT' THEN [token] ELSE json_extract(token, '$[*]') END AS members
    FROM own WHERE key IN ('keywords', 'roles', 'forms', 'queryComments', 'query_comments')),
nested AS (
    SELECT page_id, item_pos, list_name, place, e.key, e.value AS token
    FROM (SELECT *, unnest(members) AS member, generate_subscripts(members, 1) AS place FROM lists), json_each(member) e),
spelled AS (
    SELECT *, lower(regexp_replace(key, '([A-Z])', '_\1', 'g')) AS field, token ->> '$' AS plain,
           coalesce(json_type(token), 'NULL') AS kind,
           CASE WHEN json_type(token) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN token::DOUBLE END AS number
    FROM (FROM own UNION ALL FROM nested))
SELECT page_id, item_pos, list_name, place, field,
       CASE WHEN kind = 'BOOLEAN' THEN if(plain = 'true', 'True', 'False') ELSE plain END AS as_text,
       CASE WHEN number IS NOT NULL THEN trunc(number)::BIGINT
            WHEN kind = 'VARCHAR' AND regexp_full_match(plain, '\s*[+-]?\d+\s*') THEN plain::BIGINT
            ELSE (kind = 'BOOLEAN' AND plain = 'true')::BIGINT END AS as_integer,
       coalesce(number <> 0, regexp_full_match(lower(plain), '\s*(true|1|yes|y|t)\s*'), false) AS as_flag,
       kind = 'NULL' OR plain = '' OR number IS NOT DISTINCT FROM 0 AS is_empty,
       CASE WHEN is_empty THEN TIMESTAMP '1969-04-20 16:20:00'
            WHEN number IS NOT NULL THEN make_timestamp((number * 1e6)::BIGINT)
            WHEN regexp_full_match(plain, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?') THEN TRY_CAST(plain AS TIMESTAMP)
            WHEN regexp_full_match(plain, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(plain AS TIMESTAMPTZ))) END AS as_time
FROM spelled
