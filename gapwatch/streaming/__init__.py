"""Structured Streaming jobs over the check log as it lands.

State lives in tables, not in an unbounded state store: each micro-batch is
merged into its target with an idempotent step (anti-join on check_id, a
``min`` merge, or "emit once" against what was already emitted), so a batch
replayed after a failure or a restart from the checkpoint changes nothing.
"""
