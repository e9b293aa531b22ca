-- uses: item_fields
SELECT page_id, item_pos, arg_min(label, priority) AS field
FROM item_fields JOIN (VALUES
    (1, '', 'date_created', 'dateCreated'), (2, '', 'date_modified', 'dateModified'),
    (3, '', 'enrollment_start_date', 'enrollmentStartDate'), (4, '', 'start_date', 'startDate'),
    (5, '', 'end_date', 'endDate'), (6, '', 'due_date', 'dueDate'), (7, '', 'visit_date', 'visitDate'),
    (8, '', 'date_coded', 'dateCoded'), (9, 'keywords', 'date_added', 'keywords.dateAdded'),
    (10, 'querycomments', 'date', 'queryComments.date'), (11, 'roles', 'date_created', 'roles.dateCreated'),
    (12, 'roles', 'date_modified', 'roles.dateModified')) AS checked(priority, list_name, field, label)
    USING (list_name, field)
WHERE as_time IS NULL
GROUP BY page_id, item_pos
