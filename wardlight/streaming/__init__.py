"""Support for running jobs on Structured Streaming.

Log and metric messages can arrive arbitrarily late, and a watermark would drop them. Jobs
therefore persist their input in tables and, in every micro-batch, recompute only the results that
the new rows can affect (:mod:`~wardlight.streaming.views`). They reuse the batch logic, so the
output does not depend on arrival order, micro-batch boundaries or restarts.

When lateness has a known bound, :mod:`~wardlight.streaming.watermarked` keeps the state in
Spark's state store instead.
"""
