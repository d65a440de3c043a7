"""Streaming jobs that consume the readings feed.

Each job stores its checkpoint and tables in ``output_dir``. When restarted with the same directory, it resumes from
the checkpoint and processes only new data. No job sets a watermark, because late readings must not be dropped.
"""
