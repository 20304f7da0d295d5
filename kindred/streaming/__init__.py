"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a checkpoint location and returns the started query. Results
do not depend on arrival order, batch boundaries or restarts. Late data is never dropped, so no job
sets a watermark, and state grows with the number of keys.
"""
