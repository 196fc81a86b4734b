"""Streaming jobs that update tables incrementally as files arrive.

Documents can arrive weeks late, and some source clocks are off by years. No job here uses a watermark: it would
drop late documents, and a far-future timestamp would advance it past all valid data. Results are independent of
arrival order and micro-batch boundaries, and every job can be stopped and restarted at any point.
"""
