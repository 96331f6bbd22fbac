"""Streaming versions of the operators.

Spark's built-in state management is used where possible (clock-aligned windows, latest values).
Operators that depend on arrival order run in `foreachBatch`, reuse the DataFrame code of their batch
versions, and persist the few pending samples in a state table. A keyed state function would instead route
the highest-volume series' entire micro-batch through a single Python task.
"""
