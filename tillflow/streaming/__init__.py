"""Structured Streaming jobs.

No job sets a watermark: backfilled lines are old by design and late data must not be dropped.
Unbounded state is stored in tables, with hot keys pre-aggregated before the shuffle. Batch writes
are idempotent.

Each job returns its running query. By default it stops after processing all available data; given
a trigger interval such as ``"30 seconds"``, it keeps polling its source.
"""
