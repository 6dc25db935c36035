"""Materialized views maintained by streaming queries, one per module.

Events can arrive hours or days late, and a view must produce the same result regardless of arrival
order or batch boundaries, so no view drops late rows with a watermark. State that would grow with
event volume is kept in a time-partitioned table rather than in the state store, and each batch
reads only the partitions it affects.
"""
