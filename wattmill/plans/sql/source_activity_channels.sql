SELECT * EXCLUDE (landed_at, lengths, length)
FROM current_bundles SEMI JOIN due_workouts USING (activity_id)
