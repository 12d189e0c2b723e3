"""quorum: a Spark engine that decides when every expected result of a transfer has arrived.

A transfer (the *candidate*) declares rules, and each rule calls for actions. A rule
engine publishes one verdict per rule and an action engine one result per action it ran.
quorum reads both logs, collects them per transfer in arrival order, gates the rule
aggregate on its verdict count, pairs it with the action results seen so far and emits
the transfers whose required actions are all reported.

Sub-packages:

* ``sources``   - reading and writing keyed record logs; decoding and validation.
* ``functions`` - Column expressions over the nested record types.
* ``operators`` - reusable DataFrame operators: skew-safe running scans, ordered
  collection, as-of and time-band joins.
* ``plans``     - the jobs and reports, each a function of DataFrames or of a table folder.
* ``streaming`` - the same jobs as restartable Structured Streaming queries.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
