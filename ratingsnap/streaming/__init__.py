"""Structured Streaming jobs that update tables incrementally as warehouse rows arrive.

Rows can arrive years late and must still be processed, so no job sets a watermark. Small state is kept
in Spark's state store. State as large as a warehouse table is kept in Parquet, where hot keys can be
split and nothing has to be reloaded on restart.
"""
