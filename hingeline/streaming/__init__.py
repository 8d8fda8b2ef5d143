"""Structured Streaming jobs. Each keeps its checkpoint and output under one directory, and can be
stopped at any time and restarted from that directory without losing or duplicating rows.
"""
