SELECT DISTINCT record_revision_id, study_key, record_id, record_revision, data_revision, subject_key, form_key,
       record_status, role, "user" AS user_login, reason_for_change, deleted, date_created
FROM record_revisions WHERE year(date_created) = 2024 AND role IN ('Coordinator', 'Investigator')
