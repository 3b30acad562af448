"""Structured Streaming jobs over landed files and delete logs.

These jobs do not use watermarks: late rows are detected per key, using state that never
expires. Every job can be restarted from its checkpoint and processes each input row exactly once.
"""
