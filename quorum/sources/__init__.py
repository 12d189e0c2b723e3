"""Reading and writing record logs, and turning raw records into typed rows."""

from quorum.sources.logs import read_log, read_log_stream, read_table, write_json_log, read_json_log
from quorum.sources.decode import decode_verdicts, decode_action_results, quarantine, split_verdicts, split_action_results

__all__ = [
    "read_log", "read_log_stream", "read_table", "write_json_log", "read_json_log",
    "decode_verdicts", "decode_action_results", "quarantine", "split_verdicts",
    "split_action_results",
]
