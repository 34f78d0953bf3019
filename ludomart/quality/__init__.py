"""Data quality audits of the event log and of how the marts process it."""
