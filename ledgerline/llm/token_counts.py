"""Token counts by rank-synchronous merging.

A byte-level pair-encoding tokenizer splits a text into pre-tokens and merges,
within each, the adjacent pair of lowest rank until no pair is in the merge
table.  Here all new pre-tokens of a batch lie in one flat array, and each step
merges the lowest-ranked pair of every pre-token at once.  What survives is
counted; the ids themselves are never needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, then letters, digits and other signs with at most one space before, then white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# A worker forgets its known pre-tokens beyond this many, which bounds its memory.
KNOWN_PRE_TOKENS = 400_000
NO_PAIR = np.int64(1 << 40)


def byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class MergeCounter:
    """Counts the tokens of texts by the merge table of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        plain = all(not (t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"]) for t in spec["added_tokens"])
        if spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not plain:
            raise ValueError(f"{path} is not a plain byte-level pair encoding")
        ids = model["vocab"]
        self.byte_ids = np.array([ids[name] for _, name in sorted(byte_names().items())], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols left of each non-empty byte string.

        A merged symbol's own pairs always rank below the merge that made it, so
        all places of a lowest pair can go in one step; where they overlap, as in
        a row of equal signs, every other place from the left does.
        """
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        left = np.zeros(len(words), dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        symbol = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        rank = np.full(len(symbol), NO_PAIR)
        rank[:-1] = np.where(owner[:-1] == owner[1:], self._rank(symbol[:-1], symbol[1:]), NO_PAIR)
        while len(symbol):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_PAIR
            left[owner[starts[done]]] = counts[done]
            if done.any():
                going = np.repeat(~done, counts)
                owner, symbol, rank = owner[going], symbol[going], rank[going]
                lowest, counts = lowest[~done], counts[~done]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, counts))
            row_starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            in_row = np.arange(len(at)) - np.repeat(row_starts, np.diff(row_starts, append=len(at)))
            at = at[in_row % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            owner, symbol, rank = owner[keep], symbol[keep], rank[keep]
            stale = np.unique(np.concatenate([at, at[at > 0] - 1]))
            last = stale == len(symbol) - 1
            rank[stale[last]] = NO_PAIR
            stale = stale[~last]
            same = owner[stale] == owner[stale + 1]
            rank[stale] = np.where(same, self._rank(symbol[stale], symbol[stale + 1]), NO_PAIR)
        return left

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as one token."""
        out, pieces = [], []
        for text in texts:
            parts = self.special.split(text)
            pieces.append([token for part in parts for token in PRE_TOKEN.findall(part)])
            out.append(len(parts) - 1)
        if len(self.known) > KNOWN_PRE_TOKENS:
            self.known = {}
        new = list(set().union(*pieces) - self.known.keys())
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            self.known.update(zip(part, self.merge([p.encode() for p in part]).tolist(), strict=True))
        return [n + sum(map(self.known.__getitem__, tokens)) for n, tokens in zip(out, pieces, strict=True)]


@lru_cache(maxsize=1)
def merge_counter(path: str) -> MergeCounter:
    """The counter of a tokenizer file, kept while a Python worker lives."""
    return MergeCounter(path)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``tokenizer_path`` names a byte-level tokenizer file that every machine has.
    A null or empty text has no bytes and no tokens.  Repeated rows and rows
    without an id are counted like any other.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n_tokens = pa.array(counter.count([t or "" for t in part["text"].to_pylist()]), pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
