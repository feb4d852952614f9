SELECT * EXCLUDE (loaded_at) FROM loaded_snapshots
