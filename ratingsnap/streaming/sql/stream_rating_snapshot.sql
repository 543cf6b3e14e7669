SELECT * FROM rating_snapshot
