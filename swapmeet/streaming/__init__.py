"""Structured Streaming jobs that update tables incrementally as rows arrive.

The jobs use no watermarks, so late rows are never dropped and results do not depend on batch
boundaries or arrival order. Every write is tagged with its micro-batch ID, which makes replaying
a batch after a restart idempotent.

Each job is a class: `writer(stream)` returns a `DataStreamWriter` to start with any trigger, and
`result()` reads its output. `run_<job>` replays the tables in a data directory through the job.
"""
