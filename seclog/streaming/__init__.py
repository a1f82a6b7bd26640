"""Structured Streaming jobs. Each returns its started query and resumes from its checkpoint.

Late events are never dropped, so no job uses a watermark. Counters and sketches are kept in Spark's
state store. State that would grow with event volume is kept in date-partitioned tables instead,
and each micro-batch reads only the partitions it affects.
"""
