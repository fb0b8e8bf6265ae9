"""Benchmark decontamination: rare n-gram seeds, then local alignment.

A test item that leaked into training text shares n-grams with it even when words
were changed, added or dropped.  The corpus is read twice: first to count how
often each of the items' n-grams occurs, then to find their places.  Each place joins a
passage to an item, and a Smith-Waterman alignment of their words tells how much
of the item the passage holds.  A rare n-gram leads straight to the alignment.  A common
one does so only where the passage has enough of the item's words in any order,
which every copy has, so a copy is found however often it was repeated.

Test items are taken in blocks of bounded size, each sent to the executors and
compared with all documents, so a benchmark of any size works in the same memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import LOWER, NOT_ALPHANUMERIC, byte_slices, run_hashes, runs_inside, word_bounds, word_hashes

MATCH, MISMATCH, GAP = 2, -1, -1
# An item's n-gram is common if the corpus has it this many times as often as the median of those that occur.
COMMON = 20


@dataclass(frozen=True)
class Words:
    """Word hashes of texts, which text each n-gram begins in and its hash."""

    words: np.ndarray
    first: np.ndarray  # number of each text's first word, one more entry than texts
    at: np.ndarray  # first word of every n-gram
    grams: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, size: int) -> Words:
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, NOT_ALPHANUMERIC)
    words = word_hashes(data, starts, ends)
    at = np.flatnonzero(runs_inside(first, size))
    return Words(words, first, at, run_hashes(words, size)[at])


@dataclass(frozen=True)
class Items:
    """Test items: ids, words, and every n-gram in order of its hash with its item and place in it."""

    ids: list[int]
    words: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number in ``grams``, number of an equal n-gram here), all pairs."""
        quick = np.zeros(1 << 20, dtype=bool)
        quick[self.grams >> np.uint64(44)] = True
        some = np.flatnonzero(quick[grams >> np.uint64(44)])
        low = np.searchsorted(self.grams, grams[some], "left")
        count = np.searchsorted(self.grams, grams[some], "right") - low
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(some, count), np.repeat(low, count) + inner


def items_of(rows: list[tuple[int, str]], size: int) -> Items:
    (_, _, data, offsets), = byte_slices(pa.array([text for _, text in rows]), limit=1 << 40)
    w = words_of(data, offsets, size)
    item = np.searchsorted(w.first, w.at, "right") - 1
    order = np.argsort(w.grams, kind="stable")
    own = [w.words[a:b] for a, b in zip(w.first, w.first[1:])]
    return Items([i for i, _ in rows], own, w.grams[order], item[order], (w.at - w.first[item])[order])


def aligned_share(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The share of the item's words that the best local alignment matches, and where in the passage it ends.

    Score and number of matches travel in one integer, score first.  Gaps along
    the passage are a running maximum, so a row takes a few array operations.
    """
    unit = 1 << 20
    best, end = 0, 0
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    steps = np.arange(len(row)) * (-GAP * unit)
    for word in item:
        step = np.where(passage == word, MATCH * unit + 1, MISMATCH * unit)
        now = np.maximum(row + GAP * unit, 0)
        now[1:] = np.maximum(now[1:], row[:-1] + step)
        row = np.maximum(np.maximum.accumulate(now + steps) - steps, 0)
        row[row < unit] = 0
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return (best % unit) / len(item), end


def _counts(docs: DataFrame, items: Items, size: int) -> np.ndarray:
    """How often the corpus has each of the items' n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.grams), dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in byte_slices(batch["text"]):
                _, found = shared.value.hits(words_of(data, offsets, size).grams)
                total += np.bincount(found, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["gram", "n"])

    summed = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(items.grams), dtype=np.int64)
    out[[r["gram"] for r in summed]] = [r["n"] for r in summed]
    return out


def common_grams(items: Items, counts: np.ndarray) -> np.ndarray:
    """Which n-grams the corpus has far more often than it has the item's others."""
    order = np.lexsort((counts, items.item))
    order = order[counts[order] > 0]
    owners, first, n = np.unique(items.item[order], return_index=True, return_counts=True)
    median = np.ones(len(items.ids))
    median[owners] = counts[order[first + n // 2]]
    return counts > COMMON * median[items.item]


def may_hold(passage: np.ndarray, item: np.ndarray, similarity: float) -> bool:
    """False if the passage lacks so many of the item's words that no alignment reaches ``similarity``."""
    there = set(passage.tolist())
    return sum(word in there for word in item.tolist()) / len(item) >= similarity


def _leaks(docs: DataFrame, items: Items, common: np.ndarray, size: int, similarity: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, common))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (items, common), known = shared.value, {}
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = []
            for first, _, data, offsets in byte_slices(batch["text"]):
                w = words_of(data, offsets, size)
                gram, seed = items.hits(w.grams)
                text = np.searchsorted(w.first, w.at[gram], "right") - 1
                item, begin = items.item[seed], w.at[gram] - items.place[seed]
                best: dict[tuple[int, int], tuple[float, int]] = {}
                # Seeds of one copy point to about the same beginning and share an alignment.
                order = np.lexsort((begin, item, text))
                last = (-1, -1, 0)
                for t, i, b, often in zip(*(a[order].tolist() for a in (text, item, begin, common[seed])), strict=True):
                    own = items.words[i]
                    slack = len(own) // 4 + 2
                    if last[:2] == (t, i) and b - last[2] <= slack // 2:
                        continue
                    low = max(w.first[t], b - slack)
                    passage = w.words[low : min(w.first[t + 1], b + len(own) + 2 * slack)]
                    if often and not may_hold(passage, own, similarity):
                        continue
                    last = (t, i, b)
                    key = (i, passage.tobytes())
                    if key not in known:
                        if len(known) > 10_000:
                            known.clear()
                        known[key] = aligned_share(own, passage)
                    share, end = known[key]
                    if share >= similarity:
                        best[t, i] = max(best.get((t, i), (0.0, 0)), (share, int(low + end - w.first[t])))
                rows += [(ids[first + t], items.ids[i], share, end) for (t, i), (share, end) in best.items()]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "similarity", "end_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, LEAK_COLUMNS)


LEAK_COLUMNS = "doc_id long, item_id long, similarity double, end_word long"


def _blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator():
        if block and size + len(row["text"]) > most_bytes:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, ngram: int = 5, similarity: float = 0.8, block_bytes: int = 4 << 20
) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``end_word`` for each test item that a document holds.

    ``similarity`` is the share of the item's words that the best alignment
    matches in order; ``end_word`` is the document's word after it.  Words are
    compared without case and punctuation.  Items of fewer than ``ngram`` words say
    too little to prove a leak and are left out, like null ones.  Null and empty documents
    hold nothing.  Repeated documents or items give repeated rows.
    """
    found = []
    for rows in _blocks(benchmark, block_bytes):
        items = items_of(rows, ngram)
        if len(items.grams):
            found.append(_leaks(docs, items, common_grams(items, _counts(docs, items, ngram)), ngram, similarity))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], LEAK_COLUMNS)
