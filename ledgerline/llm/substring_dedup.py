"""Removal of passages that already stand elsewhere, by windows of consecutive words.

Nearly all windows of a corpus occur once, and exact counting would shuffle them
all.  A count-min sketch finds most of them first:

1. Every task counts into slots; slots are summed over tasks.  What is counted
   for a window is the lowest-hashed core of a few words inside it.  Equal windows have equal cores,
   so the count is never below the window's own, and neighbouring windows share a core.
2. Windows whose slots all hold at least 2 may be repeated.  Only these are
   grouped, by 96 bits of hashes, to find the first document that has each.
3. Back in its document, a window is a repetition unless this document is that
   first one and it is the window's first place there.

The sketch grows with the corpus, so that about one single window in forty passes it,
up to a limit of memory.  Beyond that limit more single windows pass; none is ever lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import WHITE_SPACE, byte_slices, run_hashes, runs_inside, word_bounds, word_hashes

CORE = 8
PLACE_BITS = 30
SLOT_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
LAST_ID = (1 << 63) - 1
# Text has about one core for every 50 bytes, which leaves five slots of six at 0.
BYTES_PER_SLOT = 8
FEWEST_SLOTS = 1 << 16


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (span - width)], values[span - width :])


@dataclass(frozen=True)
class Windows:
    """The windows of a run of texts: number of the first word, core's hash and core's place."""

    at: np.ndarray
    core: np.ndarray
    core_at: np.ndarray


def windows_of(words: np.ndarray, first: np.ndarray, size: int) -> Windows:
    core = min(CORE, size)
    if len(words) < size:
        nothing = np.zeros(0, dtype=np.int64)
        return Windows(nothing, nothing.astype(np.uint64), nothing)
    hashes = run_hashes(words, core)
    keep = np.uint64((1 << PLACE_BITS) - 1)
    # Hash first, place second: of equal cores in a window the leftmost is taken.
    placed = (hashes & ~keep) | np.arange(len(hashes), dtype=np.uint64)
    at = np.flatnonzero(runs_inside(first, size))
    core_at = (_lowest(placed, size - core + 1)[at] & keep).astype(np.int64)
    return Windows(at, hashes[core_at], core_at)


def slots_for(docs: DataFrame, most_bytes: int) -> int:
    """The slots of a sketch row that suit the corpus; all rows together take ``most_bytes`` at most."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(FEWEST_SLOTS, min(size // BYTES_PER_SLOT, most_bytes * 8 // len(SLOT_FACTORS)))


def _slots(cores: np.ndarray, width: int) -> list[np.ndarray]:
    """A slot in each row of the sketch; rows of ``width`` slots follow each other."""
    half = np.uint64(32)
    return [
        ((((cores * np.uint64(f)) >> half) * np.uint64(width)) >> half).astype(np.int64) + row * width
        for row, f in enumerate(SLOT_FACTORS)
    ]


def _hashed_words(data: np.ndarray, offsets: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
    return word_hashes(data, starts, ends, seed), first


def repeated_slots(docs: DataFrame, size: int, width: int) -> np.ndarray:
    """One bit per slot of the merged sketch: whether it counted more than once."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in byte_slices(batch["text"]):
                found = windows_of(*_hashed_words(data, offsets), size)
                cores = found.core[np.flatnonzero(np.diff(found.core_at, prepend=-1))]  # each place once
                slot, n = np.unique(np.concatenate(_slots(cores, width)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(np.minimum(n, 2).astype(np.int32))], ["slot", "n"])

    slots = docs.select("text").mapInArrow(count, "slot long, n int").groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1")
    # Spark's bitmaps number bits from 1.
    maps = slots.select((F.col("slot") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    out = np.zeros(len(SLOT_FACTORS) * width // 8 + 1, dtype=np.uint8)
    for row in maps.toLocalIterator():
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        place = out[(row["part"] - 1) * len(part) :][: len(part)]
        place[:] = part[: len(place)]
    return out


def _may_repeat(found: Windows, sketch: np.ndarray, width: int) -> np.ndarray:
    answer = np.ones(len(found.at), dtype=bool)
    for slot in _slots(found.core, width):
        answer &= (sketch[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
    return answer


def _first_places(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a text has a hash for the first time."""
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    out = np.zeros(len(order), dtype=bool)
    out[order] = new
    return out


def remove_repeats(docs: DataFrame, size: int = 20, most_sketch_bytes: int = 384 << 20) -> DataFrame:
    """Removes every word covered by a window of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the other words,
    joined by blanks) and ``kept_sha256`` per row.  A null or empty text has no words.
    Rows without an id come after all others; rows that share an id are each
    judged against other ids and themselves.  Every Python worker
    holds the sketch, which takes a 32nd of the corpus but ``most_sketch_bytes`` at most.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), "text")
    width = slots_for(docs, most_sketch_bytes)
    shared = spark.sparkContext.broadcast(repeated_slots(docs, size, width))

    def suspects(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word, text, hash and whether first in the text, of each window that may be repeated; and words per text."""
        words, first = _hashed_words(data, offsets)
        found = windows_of(words, first, size)
        at = found.at[_may_repeat(found, shared.value, width)]
        text = np.searchsorted(first, at, "right") - 1
        hashes = run_hashes(words, size)[at] if len(at) else np.zeros(0, dtype=np.uint64)
        return first, at, text, hashes

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, _, data, offsets in byte_slices(batch["text"]):
                _, at, text, hashes = suspects(data, offsets)
                if not len(at):
                    continue
                new = _first_places(text, hashes)
                more = run_hashes(_hashed_words(data, offsets, seed=2)[0], size, seed=2)[at[new]]
                columns = [hashes[new].view(np.int64), more.astype(np.uint32).view(np.int32), ids[row + text[new]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "more", "doc_id"])

    first_docs = docs.mapInArrow(candidates, "hash long, more int, doc_id long").groupBy("hash", "more").agg(F.min("doc_id").alias("owner"))
    owned = first_docs.groupBy("owner").agg(F.collect_list("hash").alias("owned"))

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Marks the texts with windows that may be repeated; the others stay whole without another look."""
        for batch in batches:
            for row, end, data, offsets in byte_slices(batch["text"]):
                _, _, text, _ = suspects(data, offsets)
                hit = np.zeros(end - row, dtype=bool)
                hit[text] = True
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], pa.array(hit)], ["doc_id", "text", "suspect"])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                text = batch["text"][k].as_buffer().to_pybytes() if batch["text"][k].is_valid else b""
                words, removed = text.split(), 0
                if batch["suspect"][k].as_py():
                    _, at, own, hashes = suspects(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
                    mine = batch["owned"][k].values
                    mine = mine.to_numpy().view(np.uint64) if mine is not None else np.zeros(0, dtype=np.uint64)
                    repeated = at[~(_first_places(own, hashes) & np.isin(hashes, mine))]
                    cover = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(cover, repeated, 1)
                    np.add.at(cover, repeated + size, -1)
                    keep = np.cumsum(cover)[:-1] == 0
                    removed = len(words) - int(keep.sum())
                    n_words, words = len(words), list(compress(words, keep))
                else:
                    n_words = len(words)
                kept = b" ".join(words)
                rows.append((n_words, removed, kept, hashlib.sha256(kept).hexdigest()))
            n_words, removed, kept, digest = zip(*rows, strict=True) if rows else [()] * 4
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digest, pa.string())], KEPT)

    screened = docs.mapInArrow(screen, "doc_id long, text string, suspect boolean")
    joined = screened.join(owned, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "suspect", "owned")
    kept = joined.mapInArrow(finish, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


KEPT = ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"]
