"""Joining rows to facts about their keys, where a few keys may stand for a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], weight: str, most_hot: int = 1_000) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each key; ``weight`` grows with how many ``rows`` a key has.

    A key with more than one part in ``most_hot`` of the whole weight is hot.  There are fewer than ``most_hot`` of them, so
    they are broadcast and their rows stay where they are; all others meet by a shuffle.  Both tables are read twice: pass
    stored ones.
    """
    total = facts.agg(F.sum(F.col(weight).cast("double"))).first()[0] or 0
    is_hot = F.col(weight).cast("double") * most_hot > total
    hot = F.broadcast(facts.where(is_hot))
    spread = rows.join(F.broadcast(facts.where(is_hot).select(*keys)), keys, "left_anti").join(facts.where(~is_hot), keys)
    return rows.join(hot, keys).unionByName(spread)
