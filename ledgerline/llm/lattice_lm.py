"""Document probabilities from a unigram model over subword pieces, summed over all segmentations.

A word can be cut into a vocabulary's pieces in many ways.  They form a lattice,
and the word's probability is the sum over all its paths, which a forward
recursion in logarithms finds in one pass.  No piece spans a blank, so a text's
probability is the product of its words' and of the end's, and each different
word is worked out once for the whole corpus.

Pieces keep the existing vocabulary; their scores are frequencies in the training
documents.  Word scores reach the documents in two ways: a bounded table of
the most frequent words goes to every executor, and the rest, which no text
has often, is joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

WORD_START = "▁"  # how the vocabulary writes a blank before a word
COUNTED_WORDS = 200_000
FREQUENT_WORDS = 150_000
LN10 = log(10)


class Lattice:
    """Piece probabilities and the forward recursion over them."""

    def __init__(self, pieces: dict[str, float]):
        """``pieces``: natural logarithm of each piece's probability; bytes are written ``<0x41>``."""
        # Every beginning of a piece is a key, so that a search can stop where no piece goes on.
        self.scores: dict[str, float | None] = {}
        for piece in pieces:
            for end in range(1, len(piece)):
                self.scores.setdefault(piece[:end], None)
            self.scores[piece] = pieces[piece]
        self.bytes = [pieces.get(f"<0x{b:02X}>", -30.0) for b in range(256)]

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of all segmentations; unknown characters go by their bytes."""
        word, scores = WORD_START + word, self.scores
        reached: list[float | None] = [None] * (len(word) + 1)
        reached[0] = 0.0
        for start, here in enumerate(reached[:-1]):
            here = reached[start]
            if here is None:
                continue
            if scores.get(word[start]) is None:
                step = here + sum(self.bytes[b] for b in word[start].encode())
                there = reached[start + 1]
                reached[start + 1] = step if there is None else _log_sum(there, step)
            for end in range(start + 1, len(word) + 1):
                part = word[start:end]
                if part not in scores:
                    break
                score = scores[part]
                if score is not None:
                    there = reached[end]
                    reached[end] = here + score if there is None else _log_sum(there, here + score)
        return reached[-1]


def _log_sum(a: float, b: float) -> float:
    return a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def _text_bytes(texts: pa.Array) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """``word``, ``n`` (in all documents) and ``c`` (in training documents) of every different word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, train = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            words = list(every)
            c = [train[w] for w in words]
            columns = [pa.array(words, pa.binary()).cast(pa.string()), pa.array(every.values(), pa.int64()), pa.array(c, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n", "c"])

        for batch in batches:
            for text, learns in zip(_text_bytes(batch["text"]), batch["training"].to_pylist(), strict=True):
                words = words_of(text)
                every.update(words)
                if learns:
                    train.update(words)
                if len(every) > COUNTED_WORDS:
                    yield rows()
                    every.clear()
                    train.clear()
        if every:
            yield rows()

    rows = docs.select("text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(count, "word string, n long, c long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def piece_scores(words: DataFrame, vocabulary_path: str, ends: int) -> tuple[dict[str, float], float]:
    """Log-probabilities of the vocabulary's pieces and of a text's end, by frequency in the training words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
        total = np.zeros(model.get_piece_size(), dtype=np.int64)
        for batch in batches:
            found = model.encode(batch["word"].to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            ids = np.fromiter((i for own in found for i in own), dtype=np.int64, count=int(sizes.sum()))
            np.add.at(total, ids, np.repeat(batch["c"].to_numpy(), sizes))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "n"])

    summed = words.filter("c > 0").select("word", "c").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = {r["piece"]: r["n"] for r in summed.collect()}  # no more rows than the vocabulary has pieces
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    names = {i: model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))}
    total = log(sum(counts.values()) + len(names) + ends + 1)
    return {name: log(counts.get(i, 0) + 1) - total for i, name in names.items()}, log(ends + 1) - total


def _frequent(words: DataFrame, most: int) -> int:
    """The least count from which on there are at most ``most`` words."""
    level = F.floor(F.log2("n") * 8).cast("int")
    sizes = {r["level"]: r["n"] for r in words.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, least = 0, max(sizes, default=0) + 1
    for size in sorted(sizes, reverse=True):
        total += sizes[size]
        if total > most:
            break
        least = size
    return least


def score_documents(docs: DataFrame, training: Column, vocabulary_path: str, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probabilities of every row's whole text, learned from the rows where ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens`` (all in training), ``base_score`` (single words with
    add-one smoothing) and ``score`` (the subword lattice).  A null or empty text is
    its end alone.  Repeated rows, and rows without an id, are scored like any other;
    with nothing to learn from, all pieces are equally likely.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = word_counts(docs, F.col("training")).checkpoint()
    ends = docs.filter("training").count()
    seen = counts.filter("c > 0").agg(F.count(F.lit(1)).alias("v"), F.coalesce(F.sum("c"), F.lit(0)).alias("n")).first()
    train_tokens, different = seen["n"] + ends, seen["v"] + (ends > 0)
    pieces, end_score = piece_scores(counts, vocabulary_path, ends)
    shared = spark.sparkContext.broadcast(pieces)  # as many as the vocabulary has

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            found = [lattice.log_probability(w) / LN10 for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], ["word", "n", "c", "lattice"])

    scored = counts.mapInArrow(score, "word string, n long, c long, lattice double").checkpoint()
    least = _frequent(scored, frequent_words)
    frequent = F.floor(F.log2("n") * 8) >= least
    top = scored.filter(frequent).select("word", "c", "lattice").toPandas()  # at most frequent_words rows
    table = spark.sparkContext.broadcast(([w.encode() for w in top["word"]], top["c"].to_numpy(np.int64), top["lattice"].to_numpy(float)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over each text's frequent words, then a row per other word."""
        words, c, lattice = table.value
        place = {w: k for k, w in enumerate(words)}
        c, base, lattice = np.append(c, 0), np.append(np.log10(c + 1.0), 0.0), np.append(lattice, 0.0)
        names = ["doc_id", "row", "word", "times", "n_tokens", "n_known", "base", "lattice"]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows = []
                for doc_id, row, text in zip(part["doc_id"].to_pylist(), part["row"].to_pylist(), _text_bytes(part["text"]), strict=True):
                    own = words_of(text)
                    k = np.fromiter((place.get(w, -1) for w in own), dtype=np.int64, count=len(own))
                    # No word has a blank in it: this key meets none in the join, and keys differ, so rows spread evenly.
                    rows.append((doc_id, row, f" {row}", 0, len(own), int((c[k] > 0).sum()), float(base[k].sum()), float(lattice[k].sum())))
                    rare = Counter(own[i] for i in np.flatnonzero(k < 0))
                    rows += [(doc_id, row, w.decode(), n, 0, 0, 0.0, 0.0) for w, n in rare.items()]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    sums = numbered.select("doc_id", "row", "text").mapInArrow(
        look_up, "doc_id long, row long, word string, times long, n_tokens long, n_known long, base double, lattice double"
    )
    rare = scored.filter(~frequent).select(F.col("word").alias("rare"), "c", F.col("lattice").alias("rare_lattice"))
    joined = sums.join(rare, F.col("word") == F.col("rare"), "left")
    times, c = F.col("times"), F.coalesce("c", F.lit(0))
    totals = joined.groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_words"),
        F.sum(F.col("n_known") + F.when(c > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times * F.log10(c + 1.0)).alias("base"),
        F.sum(F.col("lattice") + times * F.coalesce("rare_lattice", F.lit(0.0))).alias("lattice"),
    )
    n_tokens = F.col("n_words") + 1
    return totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(train_tokens + different + 1))).alias("base_score"),
        (F.col("lattice") + end_score / LN10).alias("score"),
    )
