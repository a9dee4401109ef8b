"""Named jobs, each taking (spark, data_dir) and returning a DataFrame."""
