"""Streaming jobs that incrementally update an output table from raw files.

Rows can arrive weeks late and out of order, and none may be dropped, so no job sets a watermark.
Spark's state store holds only hourly running totals. State that grows with the number of users or
events is stored in Parquet tables instead, where it uses no executor memory.
"""
