-- uses: current_records
SELECT r.*, e.key AS variable_name, e.value AS token, e.type AS json_kind, e.value ->> '$' AS cell,
       CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN e.value::DOUBLE END AS number
FROM current_records r, json_each(r.payload) e
