SELECT DISTINCT * FROM record_revisions
