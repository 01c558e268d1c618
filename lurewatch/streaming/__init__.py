"""Structured Streaming jobs that process new files as they are added to a table.

Each job stores its tables and checkpoint in ``output_dir``. When restarted with the same directory, it
resumes from the checkpoint without losing or duplicating rows. By default it processes all available
files and returns its stored result; a ``Pace`` with an interval keeps it running.
"""
