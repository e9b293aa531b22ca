WITH RECURSIVE anchored AS (
    SELECT *, (SELECT arg_min(a.interval_id, a.ord) FROM study_intervals a
               WHERE a.study_key = i.study_key AND a.interval_name = nullif(i.defined_using_interval, '')) AS anchor_id
    FROM study_intervals i),
descent AS (
    SELECT interval_id, if(defined_using_interval <> '', 'missing_anchor', 'resolved') AS status,
           if(status = 'resolved', interval_id, NULL) AS root_interval_id,
           if(status = 'resolved', 0::BIGINT, NULL) AS depth, depth AS due_day
    FROM anchored WHERE anchor_id IS NULL
    UNION ALL
    SELECT a.interval_id, status, root_interval_id, depth + 1, due_day + coalesce(due_date_will_be_in, 0)
    FROM descent d JOIN anchored a ON a.anchor_id = d.interval_id)
SELECT interval_id, study_key, interval_name, coalesce(status, 'cyclic') AS status, root_interval_id, depth, due_day,
       due_day - coalesce(negative_slack, 0) AS first_day, due_day + coalesce(positive_slack, 0) AS last_day
FROM study_intervals LEFT JOIN descent USING (interval_id)
