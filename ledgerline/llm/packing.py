"""Packing documents into token sequences by linear grouping and best fit.

How full the sequences get depends only on how many pieces of each length there
are, and no more lengths exist than a sequence has tokens.  So executors
tokenize and count lengths, the driver plans on those counts, and executors
look up each piece's place:

1. Long pieces, sorted by length, are cut into groups of equal cardinality, and
   each is rounded up to the longest of its group (linear grouping).
2. With so few sizes, a configuration is found for the longest one left: the
   combination of remaining sizes that fills the sequence best.  It is
   repeated while its sizes last.
3. Actual pieces take the rounded ones' places, which leaves a little more room.
4. Short pieces go, longest first, where they leave the least room (best fit).

Nothing in the plan grows with the number of documents but its counts.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.token_counts import byte_names
from ledgerline.session import checkpoint_dir

# A worker forgets its known words beyond this many, which bounds its memory.
KNOWN_WORDS = 500_000
# Pieces of one length that one task numbers.
RANK_BLOCK = 1_000_000


# The pre-token pattern that ``WordIds`` reproduces for plain words.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words of Latin letters, digits and signs, but for those that open a contraction or a special token.
PLAIN_WORD = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿ]+")
PLAIN_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of words without white space, as packed 32-bit numbers, each found when first asked for.

    A plain word is lower-cased and split here, so that its parts go straight to
    the tokenizer's merge model.  Any other word takes the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or splits[0].get("pattern") != {"Regex": PRE_TOKENS}:
            raise ValueError(f"{path} does not split lower-case words into letters, digits and signs")
        self.merge = self.tokenizer.model.tokenize
        self.names = byte_names()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD.fullmatch(text):
            parts = PLAIN_PARTS.findall(text.lower())
            if len(parts) > 1:
                packed = b"".join([self[p.encode()] for p in parts])
            else:
                part = parts[0]
                if not part.isascii():
                    part = part.encode().decode("latin-1").translate(self.names)
                packed = pack_ids([t.id for t in self.merge(part)])
        else:
            packed = pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = packed
        return packed


class WordEncoder:
    """Token ids of texts, as packed 32-bit numbers, from a tokenizer that never joins words over white space."""

    def __init__(self, path: str):
        self.known = WordIds(path)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        # Lower case leaves fewer different words, but would turn "<|X|>" into a special token.
        texts = [text if b"<" in text else text.lower() for text in texts]
        return [b"".join(map(self.known.__getitem__, text.split())) for text in texts]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept while a Python worker lives."""
    return WordEncoder(path)


PIECE_COLUMNS = "doc_id long, piece int, start long, length int, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and a closing ``end_id``, cut into pieces of at most ``capacity`` tokens."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]]
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(own) // 4, zlib.crc32(own)))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_COLUMNS)


@dataclass
class Run:
    """``count`` sequences in a row, alike in the lengths that they hold, and where each length's pieces come from."""

    first: int
    count: int
    used: int


class Plan:
    """Places for pieces, by length and by their number among the pieces of that length."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 1000, short: int = 8):
        self.capacity, self.taken = capacity, dict.fromkeys(counts, 0)
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first number, count, first sequence, offset
        self.sequences = 0
        long = {n: c for n, c in counts.items() if n > capacity // short}
        runs = self._configurations(long, groups)
        self._best_fit({n: c for n, c in counts.items() if n not in long}, runs)

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places.append((length, self.taken[length], count, sequence, offset))
        self.taken[length] += count

    def _configurations(self, counts: dict[int, int], groups: int) -> list[Run]:
        """Steps 1 to 3: fills sequences with the long pieces and returns them as runs."""
        size = -(-sum(counts.values()) // groups) or 1
        members: dict[int, list[list[int]]] = {}  # rounded length: [actual length, how many are left], longest first
        left: dict[int, int] = {}
        room, rounded = 0, 0
        for length in sorted(counts, reverse=True):
            rest = counts[length]
            while rest:
                if not room:
                    room, rounded = size, length
                part = min(rest, room)
                members.setdefault(rounded, []).append([length, part])
                left[rounded] = left.get(rounded, 0) + part
                rest, room = rest - part, room - part
        runs = []
        while left:
            configuration = fullest(left, self.capacity)
            times = min(left[n] // k for n, k in configuration.items())
            slots = [n for n, k in configuration.items() for _ in range(k)]
            for n, k in configuration.items():
                left[n] -= k * times
                if not left[n]:
                    del left[n]
            # Each slot takes the next actual pieces of its group; a run ends where any slot's length changes.
            filled = []
            for n in slots:
                need, own = times, []
                while need:
                    length, there = members[n][0]
                    part = min(need, there)
                    own.append([length, part])
                    need -= part
                    members[n][0][1] -= part
                    if not members[n][0][1]:
                        members[n].pop(0)
                filled.append(own)
            while times:
                count, offset = min(own[0][1] for own in filled), 0
                for own in filled:
                    self._place(own[0][0], count, self.sequences, offset)
                    offset += own[0][0]
                    own[0][1] -= count
                    if not own[0][1]:
                        own.pop(0)
                runs.append(Run(self.sequences, count, offset))
                self.sequences += count
                times -= count
        return runs

    def _best_fit(self, counts: dict[int, int], runs: list[Run]) -> None:
        """Step 4: puts the short pieces, longest first, where they leave the least room."""
        by_room: dict[int, list[Run]] = {}
        for run in runs:
            by_room.setdefault(self.capacity - run.used, []).append(run)
        for length in sorted(counts, reverse=True):
            rest = counts[length]
            rooms = [r for r in by_room if r >= length]
            heapify(rooms)
            while rest:
                if not rooms:
                    each = self.capacity // length
                    fresh = Run(self.sequences, -(-rest // each), 0)
                    self.sequences += fresh.count
                    by_room.setdefault(self.capacity, []).append(fresh)
                    heappush(rooms, self.capacity)
                room = rooms[0]
                run = by_room[room].pop()
                if not by_room[room]:
                    del by_room[heappop(rooms)]
                if run.count > rest:
                    by_room.setdefault(room, []).append(Run(run.first + rest, run.count - rest, run.used))
                    if rooms[:1] != [room]:
                        heappush(rooms, room)
                    run = Run(run.first, rest, run.used)
                self._place(length, run.count, run.first, run.used)
                rest -= run.count
                run.used += length
                now = room - length
                if now >= length and now not in by_room:
                    heappush(rooms, now)
                by_room.setdefault(now, []).append(run)


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest size left with the other remaining sizes that together come nearest to ``capacity``."""
    longest = max(left)
    room = capacity - longest
    reached: dict[int, tuple[int, int, int]] = {0: (0, 0, 0)}  # sum: size added last, how often, sum before
    for size in sorted((n for n in left if n <= room), reverse=True):
        most = min(left[size] - (size == longest), room // size)
        for total in list(reached):
            for k in range(1, most + 1):
                if (now := total + k * size) > room:
                    break
                reached.setdefault(now, (size, k, total))
        if room in reached:
            break
    out, total = {longest: 1}, max(reached)
    while total:
        size, k, total = reached[total]
        out[size] = out.get(size, 0) + k
    return out


def numbered(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Adds ``number``: a row's place among the rows of its length, from 0, the same on every run.

    A frequent length is dealt over blocks by a hash, each numbered on its own
    and shifted by the sizes of the blocks before it.
    """
    blocks = F.create_map(*[F.lit(x) for n, c in counts.items() if c > RANK_BLOCK for x in (n, -(-c // RANK_BLOCK))] or [F.lit(0), F.lit(1)])
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.coalesce(blocks[F.col("length")], F.lit(1))).cast("int")
    rows = rows.withColumn("block", block)
    sizes = rows.groupBy("length", "block").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("block")) - F.col("size")
    own = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")) - 1
    shifted = rows.withColumn("own", own).join(sizes.select("length", "block", before.alias("before")), ["length", "block"])
    return shifted.select(*PIECE, (F.col("own") + F.col("before")).alias("number"))


PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A document's tokens are followed by ``end_id``; only documents longer than
    ``capacity`` are cut.  Pieces stand in a sequence without gaps from offset 0.
    A null or empty text is its closing token alone.  Repeated rows, and rows
    without an id, are packed like any other; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    rows = pieces(docs, tokenizer_path, capacity, end_id).checkpoint()
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = np.array(sorted(Plan(counts, capacity).places), dtype=np.int64).reshape(-1, 5)

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(places[:, 1:3].sum(axis=1).max(initial=0)) + 1
        keys = places[:, 0] * span + places[:, 1]
        for batch in batches:
            number = batch["number"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy().astype(np.int64) * span + number, "right") - 1
            sequence = places[at, 3] + number - places[at, 1]
            columns = [batch[c] for c in PIECE] + [pa.array(sequence), pa.array(places[at, 4])]
            yield pa.RecordBatch.from_arrays(columns, [*PIECE, "sequence_id", "offset"])

    found = numbered(rows, counts).mapInArrow(locate, f"{PIECE_COLUMNS}, sequence_id long, offset long")
    return found.withColumn("length", F.col("length").cast("long"))
