"""Streaming jobs.

Each job monitors its source table for new files and incrementally updates a table under ``output``.
By default it processes all available data, stops and returns that table; a later call with the same
``output`` resumes from the checkpoint. Set ``every`` to a trigger interval, such as ``"1 minute"``,
to keep it running.

No job sets a watermark, because data can arrive weeks late and must still be included.
"""
