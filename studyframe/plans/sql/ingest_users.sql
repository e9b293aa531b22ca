-- uses: loaded_items, item_fields
WITH roles AS (
    SELECT page_id, item_pos, place, coalesce(max(as_text) FILTER (field = 'name'), '') AS role_name
    FROM item_fields WHERE list_name = 'roles' GROUP BY ALL)
SELECT page_id, item_pos, study_key,
       coalesce(texts['user_id'], '') AS user_id,
       coalesce(texts['login'], '') AS login,
       coalesce(texts['first_name'], '') AS first_name,
       coalesce(texts['last_name'], '') AS last_name,
       first_name || if(first_name = '' OR last_name = '', '', ' ') || last_name AS name,
       coalesce(texts['email'], '') AS email,
       coalesce(joined, '') AS role_names
FROM loaded_items
LEFT JOIN (SELECT page_id, item_pos, string_agg(role_name, ',' ORDER BY place) AS joined FROM roles GROUP BY ALL)
    USING (page_id, item_pos)
WHERE endpoint = 'users' AND flags['user_active_in_study']
