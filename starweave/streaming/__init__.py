"""Structured Streaming jobs.

Every job takes its input streams and a ``folder`` for its tables and checkpoints, and returns a
:class:`~starweave.streaming.runner.RunningJob`. When restarted with the same folder, it resumes
without losing or duplicating rows. By default it stops after processing all available input; with
a trigger ``interval`` such as "1 minute" it keeps running.

Results never depend on arrival order or micro-batch boundaries. For that reason no job uses a
watermark, which would drop late rows.
"""
