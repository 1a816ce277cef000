"""Structured Streaming jobs built from the batch operators.

Streams never use a watermark to drop data: late and future events are
always kept. Sinks are written per micro-batch into ``batch_id=<n>`` folders
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.
"""
