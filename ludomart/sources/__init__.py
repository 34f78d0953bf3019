"""Event log readers and table storage."""
