"""Reusable DataFrame operators behind the jobs."""

from quorum.operators.running import running_scan, offset_chunk, time_chunk
from quorum.operators.collect import gather_prefixes, ordered_list
from quorum.operators.band import band_join

__all__ = ["running_scan", "offset_chunk", "time_chunk", "gather_prefixes", "ordered_list", "band_join"]
