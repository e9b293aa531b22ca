-- uses: loaded_items
SELECT page_id, item_pos, endpoint, study_key,
       coalesce(integers[thing || '_id'], 0) AS entity_id,
       coalesce(texts[thing || '_name'], '') AS entity_name,
       coalesce(flags['disabled'], false) AS disabled,
       if(json_type(item, 'forms') = 'OBJECT', 1, coalesce(json_array_length(item, 'forms'), 0))::BIGINT AS form_count,
       coalesce(times['date_created'], fetched_at) AS date_created,
       coalesce(times['date_modified'], fetched_at) AS date_modified
FROM loaded_items
JOIN (VALUES ('studies', 'study'), ('sites', 'site'), ('forms', 'form'), ('intervals', 'interval'),
             ('variables', 'variable')) AS design(endpoint, thing) USING (endpoint)
