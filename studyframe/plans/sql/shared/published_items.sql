-- uses: needed_pages, loaded_items
-- The current version of everything that complete pulls list, with its place in their order.
WITH versions AS (
    SELECT loaded_items.*, integers[id_field] AS entity_id,
           coalesce(times[if(endpoint = 'recordRevisions', 'date_created', 'date_modified')], fetched_at) AS version_time,
           row_number() OVER (ORDER BY pull_id, page_no, item_pos) AS ord
    FROM loaded_items
    JOIN (VALUES ('studies', 'study_id'), ('sites', 'site_id'), ('forms', 'form_id'), ('intervals', 'interval_id'),
                 ('variables', 'variable_id'), ('subjects', 'subject_id'), ('visits', 'visit_id'),
                 ('records', 'record_id'), ('recordRevisions', 'record_revision_id'), ('queries', 'annotation_id'))
        AS ids(endpoint, id_field) USING (endpoint)
    WHERE page_id IN (SELECT page_id FROM needed_pages WHERE complete))
SELECT *, count(*) OVER (PARTITION BY endpoint, study_key, entity_id) AS version_count
FROM versions WHERE entity_id <> 0
QUALIFY row_number() OVER (PARTITION BY endpoint, study_key, entity_id ORDER BY version_time DESC, ord DESC) = 1
