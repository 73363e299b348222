"""Structured Streaming jobs. All of them resume from a checkpoint, and none drops late data.

Without a watermark, Spark's state store would have to hold every order id ever seen. Jobs that need
per-order state therefore keep it in date-partitioned tables, and each micro-batch reads only the
partitions it touches.
"""
