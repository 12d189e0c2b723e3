"""Picking rows of large text tables by id, without a shuffle of their texts where the ids can be sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import write_and_reread

#: So many ids, 8 bytes each, may go to every task to pick out their texts before a shuffle.
IDS_SENT = 1_000_000


def texts_of(texts: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """The rows of ``texts`` (id, text) that a join with ``ids``, at ``most`` so many, needs; all, if there are too many to send."""
    return texts.join(F.broadcast(ids.distinct()), "id", "left_semi") if most <= IDS_SENT else texts


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``."""
    dropped = write_and_reread(dropped.select("doc_id").distinct(), "dropped-ids")
    sent = F.broadcast(dropped) if dropped.count() <= IDS_SENT else dropped
    return docs.join(sent, "doc_id", "left_anti").select(*docs.columns)
