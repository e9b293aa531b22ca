-- uses: loaded_items
SELECT page_id, item_pos, study_key,
       coalesce(integers['coding_id'], 0) AS coding_id,
       coalesce(integers['site_id'], 0) AS site_id,
       coalesce(texts['subject_key'], '') AS subject_key,
       coalesce(texts['form_key'], '') AS form_key,
       coalesce(integers['record_id'], 0) AS record_id,
       coalesce(integers['revision'], 0) AS revision,
       coalesce(texts['variable'], '') AS variable,
       coalesce(texts['value'], '') AS value,
       coalesce(texts['code'], '') AS code,
       coalesce(texts['coded_by'], '') AS coded_by,
       coalesce(texts['reason'], '') AS reason,
       coalesce(texts['dictionary_name'], '') AS dictionary_name,
       coalesce(texts['dictionary_version'], '') AS dictionary_version,
       coalesce(times['date_coded'], fetched_at) AS date_coded
FROM loaded_items WHERE endpoint = 'codings'
