"""Structured Streaming jobs that update tables as files arrive in a landing directory.

Each ``start_*`` function takes ``(spark, landing_dir, output_dir, interval=None)`` and returns its
active queries. Without a trigger interval, they process the available files and stop. Checkpoints
are stored in ``output_dir``, so restarting a job neither loses nor duplicates rows.

Exports can arrive months late and have no arrival timestamp, so no job sets a watermark.
"""
