"""Streaming tables fed by the files that collectors write to a landing directory.

Events can arrive weeks late and must still be counted, so no query uses a watermark. Instead, state
is kept small, either in Spark's state store or in a summary table. The final tables do not depend
on file arrival order or on micro-batch boundaries.
"""
