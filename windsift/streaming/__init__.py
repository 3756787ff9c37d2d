"""Structured Streaming jobs that incrementally update stored tables from live feeds.

Readings can arrive weeks late or be corrected, so the jobs use no watermarks and never drop late data.
Without a watermark, Spark's state store would retain the entire feed indefinitely, with a partition count
fixed on the first run. State is instead kept in tables partitioned by day and key bucket, and each
micro-batch reads and rewrites only the affected partitions.

Each job stores its checkpoint in its own directory and resumes from it when restarted on that directory.
"""
