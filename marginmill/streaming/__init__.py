"""Streaming jobs that incrementally update tables from order headers and lines.

Corrections can arrive years late and must still be applied, so these jobs set no watermark. Per-order
state grows with the full order history, so it is kept in Parquet tables rather than the
state store. Results don't depend on batch boundaries, arrival order or restarts.
"""
