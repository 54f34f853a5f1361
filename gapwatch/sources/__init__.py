"""Readers of the input tables and delivered files, and writers of verdicts, findings and the outbox."""
