"""Streaming jobs that incrementally update a table as files land in the data directory.

Each job checkpoints its progress in ``output_dir``. When restarted with the same directory, it
reads only new files and applies an interrupted batch exactly once. It fails if an input was
replaced or the settings changed. No job uses a watermark: data for any year may arrive at any
time, so late rows are never dropped.
"""
