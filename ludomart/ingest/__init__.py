"""Exactly-once ingestion into the event log: JSON line dumps, backlogs and deduplication."""
