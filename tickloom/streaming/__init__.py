"""Structured Streaming jobs for the arrivals feed and the forecast log.

Corrections can arrive arbitrarily late, so the jobs use no watermarks and never drop late data. Each
job stores its tables and checkpoint under one output directory and resumes from there on restart.
The final tables are independent of batch boundaries, delivery order and replays.
"""
