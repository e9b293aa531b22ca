SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
FROM (SELECT ['study_key', 'recordId', 'subjectKey', 'visitId', 'formId', 'recordStatus', 'dateCreated'] AS names)
