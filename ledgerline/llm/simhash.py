"""SimHash near-duplicates, found by covering the fingerprints with anchor points.

Anchors are the codewords of a perfect code: each of the fingerprint's first two
groups of 23 bits lies within 3 bits of exactly one codeword of the binary Golay
code.  A fingerprint's home is the anchor nearest to it.  It is also sent to
every anchor within the covering radius plus the threshold, so of two
fingerprints within the threshold, one always visits the other's home, and only
fingerprints that meet at an anchor are compared.  A fingerprint has a bounded
number of others within the threshold, so links grow with the number of different
fingerprints, never with the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import connected_components
from ledgerline.session import checkpoint_dir

HASH_SEED = 42
BLOCK_BITS, COVERING_RADIUS = 23, 3
GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: a bit is 1 if more than half of the shingles' hashes have it."""
    words = text.lower().split()  # of bytes: changes A-Z only and splits at ASCII white space
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    ones, total = np.zeros(64, dtype=np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), dtype="<u8")
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row; a null text counts as empty."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_buffer().to_pybytes() if t.is_valid else b""), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word divided by the Golay polynomial; zero for codewords."""
    words = words.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return words


@lru_cache(maxsize=4)
def _differences(threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the differences to all codewords within reach, and how far each exceeds the covering radius."""
    words, excess = [], []
    for weight in range(COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(BLOCK_BITS), weight):
            words.append(sum(1 << b for b in bits))
            excess.append(max(0, weight - COVERING_RADIUS))
    words, excess = np.array(words, dtype=np.int64), np.array(excess, dtype=np.int64)
    syndromes = _syndrome(words)
    order = np.argsort(syndromes, kind="stable")
    counts = np.bincount(syndromes, minlength=1 << 11)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    table = np.zeros((len(counts), counts.max()), dtype=np.int64)
    beyond = np.full(table.shape, threshold + 1)
    table[syndromes[order], place] = words[order]
    beyond[syndromes[order], place] = excess[order]
    return table, beyond


def anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor that may be the home of a fingerprint within ``threshold`` bits."""
    mask = (1 << BLOCK_BITS) - 1
    table, beyond = _differences(threshold)
    low, high = prints & mask, prints >> BLOCK_BITS & mask
    s_low, s_high = _syndrome(low), _syndrome(high)
    row, i, j = np.nonzero(beyond[s_low][:, :, None] + beyond[s_high][:, None, :] <= threshold)
    near_low, near_high = low[row] ^ table[s_low[row], i], high[row] ^ table[s_high[row], j]
    return row, near_high << BLOCK_BITS | near_low


def _at_anchors(prints: DataFrame, threshold: int) -> DataFrame:
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, anchor = anchors(part["fingerprint"].to_numpy(), threshold)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), part["fingerprint"].take(pa.array(row)), part["first_id"].take(pa.array(row))],
                    ["anchor", "fingerprint", "first_id"],
                )

    return prints.mapInArrow(apply, "anchor long, fingerprint long, first_id long")


def links(prints: DataFrame, threshold: int) -> DataFrame:
    """Pairs (``src``, ``dst``) of the ``first_id`` of different fingerprints that differ in at most ``threshold`` bits.

    A fingerprint visits dozens of anchors, which Spark's size estimate does not know.  The join is therefore
    told to shuffle both sides; otherwise all visitors could be gathered on the driver for a broadcast.
    """
    home = _at_anchors(prints, 0).alias("home")
    visitor = _at_anchors(prints, threshold).alias("visitor")
    differing = F.bit_count(F.col("home.fingerprint").bitwiseXOR(F.col("visitor.fingerprint")))
    near = (F.col("home.fingerprint") < F.col("visitor.fingerprint")) & (differing <= threshold)
    met = home.join(visitor.hint("merge"), (F.col("home.anchor") == F.col("visitor.anchor")) & near)
    return met.select(F.col("home.first_id").alias("src"), F.col("visitor.first_id").alias("dst"))


def near_duplicates(docs: DataFrame, shingle: int = 3, threshold: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``threshold`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null,
    empty and blank texts have fingerprint zero and are linked like any other.  A row
    without an id keeps its fingerprint and gets the component of that
    fingerprint, or null if no row with an id has it.  Repeated rows stay.

    The joins of rows and of fingerprints shuffle both sides: a broadcast would gather a whole side on the driver.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = links(prints.filter(F.col("first_id").isNotNull()), threshold)
    component = connected_components(found).select(F.col("account_id").alias("first_id"), "component_id")
    groups = prints.join(component.hint("merge"), "first_id", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return rows.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
