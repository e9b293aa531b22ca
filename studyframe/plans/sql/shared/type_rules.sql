-- The JSON types that each checkable dictionary type accepts.
SELECT unnest(names) AS type_name, accepted FROM (VALUES
    (['int', 'integer', 'number'], ['BIGINT', 'UBIGINT', 'BOOLEAN']),
    (['float', 'decimal'], ['BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN']),
    (['bool', 'boolean'], ['BOOLEAN']),
    (['text', 'string'], ['VARCHAR'])) AS rules(names, accepted)
