SELECT * EXCLUDE (loaded_at) FROM loaded_ratings
