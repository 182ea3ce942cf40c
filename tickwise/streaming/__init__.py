"""Structured Streaming jobs.

Each job reads a stored table as a stream of new files, keeps whatever state
it needs across micro-batches, and writes its outputs so that a retried
micro-batch overwrites rather than repeats its own output. Jobs that need
per-ticker arrival clocks keep them in small state tables written once per
micro-batch ("generations"); a retried batch rebuilds its generation from
the previous one, which makes it idempotent.
"""
