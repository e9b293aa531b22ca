-- uses: deciding_polls
SELECT study_key, batch_id, outcome, poll_id, observed_at AS decided_at FROM deciding_polls
