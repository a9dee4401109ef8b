"""Multi-step jobs with storage: the daily run, backfills and the versioned history store."""
