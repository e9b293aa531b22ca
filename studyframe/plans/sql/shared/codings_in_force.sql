-- uses: page_items
SELECT * FROM (
    SELECT study_key, page_id, item_pos, TRY_CAST(item ->> 'codingId' AS BIGINT) AS coding_id,
           TRY_CAST(item ->> 'recordId' AS BIGINT) AS record_id, item ->> 'variable' AS variable,
           item ->> 'value' AS value, item ->> 'code' AS code, item ->> 'dictionaryName' AS dictionary_name
    FROM page_items WHERE endpoint = 'codings')
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY study_key, record_id, variable ORDER BY coding_id DESC, page_id DESC, item_pos DESC) = 1
