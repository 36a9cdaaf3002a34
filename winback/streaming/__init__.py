"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Some rows arrive months late and none may be dropped, so no job uses a watermark. Spark's state
store is used only where the state is one small row per customer. State that grows with every
event, such as the views seen so far, is kept in date-partitioned tables instead, and each
micro-batch reads only the partitions it affects.
"""
