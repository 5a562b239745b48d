"""Incremental loads using Structured Streaming. Queries resume from a checkpoint on restart.

Data can arrive years late and must never be dropped, so none of these streams uses a watermark.
"""
