"""Data mart maintenance: full refreshes, restarts, backlog processing, checks and publishing.

A warehouse holds one typed snapshot of the log, and every mart records the snapshot version it
reflects. That version is the only state tracked: a stale mart is rebuilt by a refresh or patched
by an incremental update, and an up-to-date mart is skipped.
"""
