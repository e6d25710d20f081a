"""Structured Streaming jobs over incoming files.

Each function returns a ``DataStreamWriter`` with its checkpoint location set; the caller chooses the trigger and
starts it. A job stores its checkpoint and output in one folder, and can be stopped and restarted at any point without
losing or duplicating results.
"""
