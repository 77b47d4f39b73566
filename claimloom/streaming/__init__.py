"""Structured Streaming jobs that incrementally update warehouse tables.

Claims, voids and corrections can arrive years late and still affect the results, so these jobs never set a
watermark or drop late data.
"""
