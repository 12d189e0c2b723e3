"""The completion stages as restartable Structured Streaming jobs.

State lives in the checkpoint (RocksDB state store); sinks are Spark's file sink, whose
commit log makes each micro-batch's output appear exactly once across restarts.
"""
