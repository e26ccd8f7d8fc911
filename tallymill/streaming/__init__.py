"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, so late-arriving rows are never dropped. The final table state is
independent of arrival order, batch sizes and restarts.
"""
