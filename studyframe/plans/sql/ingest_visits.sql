-- uses: loaded_items
SELECT page_id, item_pos, study_key,
       coalesce(integers['visit_id'], 0) AS visit_id,
       coalesce(integers['interval_id'], 0) AS interval_id,
       coalesce(texts['interval_name'], '') AS interval_name,
       coalesce(integers['subject_id'], 0) AS subject_id,
       coalesce(texts['subject_key'], '') AS subject_key,
       optional_times['start_date'] AS start_date,
       optional_times['end_date'] AS end_date,
       optional_times['due_date'] AS due_date,
       optional_times['visit_date'] AS visit_date,
       coalesce(texts['visit_date_form'], '') AS visit_date_form,
       coalesce(texts['visit_date_question'], '') AS visit_date_question,
       coalesce(flags['deleted'], false) AS deleted,
       coalesce(times['date_created'], fetched_at) AS date_created,
       coalesce(times['date_modified'], fetched_at) AS date_modified
FROM loaded_items WHERE endpoint = 'visits'
