-- uses: loaded_items
SELECT page_id, item_pos, study_key,
       coalesce(integers['record_revision_id'], 0) AS record_revision_id,
       coalesce(integers['record_id'], 0) AS record_id,
       coalesce(integers['record_revision'], 0) AS record_revision,
       coalesce(integers['data_revision'], 0) AS data_revision,
       coalesce(texts['record_status'], '') AS record_status,
       coalesce(texts['subject_key'], '') AS subject_key,
       coalesce(integers['site_id'], 0) AS site_id,
       coalesce(texts['form_key'], '') AS form_key,
       coalesce(texts['role'], '') AS role,
       coalesce(texts['user'], '') AS user_login,
       coalesce(texts['reason_for_change'], '') AS reason_for_change,
       coalesce(flags['deleted'], false) AS deleted,
       coalesce(times['date_created'], fetched_at) AS date_created
FROM loaded_items WHERE endpoint = 'recordRevisions'
