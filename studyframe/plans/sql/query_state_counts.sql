-- uses: query_states
SELECT study_key, state, count(annotation_id) AS query_count
FROM (SELECT study_key, unnest(['open', 'closed', 'unknown']) AS state
      FROM (SELECT study_key FROM data_queries UNION SELECT study_key FROM api_pages WHERE endpoint = 'studies'))
LEFT JOIN query_states USING (study_key, state)
GROUP BY ALL
