"""Places of a pattern's matches as DataFrame expressions; no Python runs on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES = "array<struct<start:bigint,end:bigint,match:string>>"


def match_places(
    text: Column, pattern: str, measure: Callable[[Column], Column] = F.length, keep: Callable[[Column], Column] | None = None
) -> Column:
    """``start``, ``end`` and ``match`` of the leftmost non-overlapping matches, in order.

    Splitting a text at the matches gives what stands between them, so places are
    running sums of sizes.  ``measure`` gives a part's size: characters by default.
    ``keep`` tells from a match whether it is returned; one that is not still uses
    up its characters.  A text without matches costs one search.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(hits, F.slice(F.split(text, pattern, -1), 1, F.size(hits)), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + measure(part["gap"]).cast("long")
        end = start + measure(part["hit"]).cast("long")
        place = F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("match")))
        kept = F.concat(state["places"], place) if keep is None else F.when(keep(part["hit"]), F.concat(state["places"], place)).otherwise(state["places"])
        return F.struct(end.alias("at"), kept.alias("places"))

    empty = F.array().cast(PLACES)
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("places"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["places"])).otherwise(empty)
