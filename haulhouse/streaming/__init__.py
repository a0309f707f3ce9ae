"""Tables maintained incrementally by streaming queries.

Late data is always processed, so no rows are dropped by a watermark. Per-package and per-trip state that a simple
aggregation can maintain lives in Spark's state store. Jobs that need a join keep their state in stored tables
instead: within a micro-batch, the large side can be pruned to the batch's IDs and skewed keys can be split, neither
of which a streaming join does.
"""
