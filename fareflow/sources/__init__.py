"""Raw table reads, the load jobs and data checks."""
