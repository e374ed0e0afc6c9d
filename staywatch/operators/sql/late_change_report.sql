-- Change records received more than an hour after their commit.
SELECT DISTINCT change_id, stay_id, op, date_diff('second', changed_at, received_at)::BIGINT AS lag_seconds
FROM encounter_changes WHERE date_diff('second', changed_at, received_at) > 3600
