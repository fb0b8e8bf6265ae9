"""Language identification by error-correcting output codes.

Every language gets a binary codeword, a row of a Hadamard matrix, so that any
two codewords differ in half of their bits.  One linear n-gram classifier per bit
predicts whether a text's language has a 1 there; decoding weighs each bit's loss by
how well that bit is predicted for the language, and takes the language with the
least loss.  A few wrong bits are corrected that way, and a text whose two best
languages are about equally far is flagged as ambiguous.

The classifiers are learned from n-gram counts of all training rows: executors
count, and only one number per language and n-gram bucket reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import LOWER, NOT_ALPHANUMERIC, byte_slices

BUCKETS = 1 << 16
GRAM_SIZES = (2, 3)
UNDETERMINED = "und"

# Letters keep their byte (ASCII ones in lower case); everything else in ASCII is one blank.
_LETTERS = np.where(NOT_ALPHANUMERIC, 0x20, LOWER).astype(np.uint8)
_LETTERS[ord("0") : ord("9") + 1] = 0x20


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts' letters, and for each text where its n-grams begin (one more entry)."""
    letters = _LETTERS[data]
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 0x20) | (letters[:-1] != 0x20)
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    letters = letters[keep].astype(np.uint32)
    # Texts are set apart by a blank before each and one after the last.
    blanks = np.insert(letters, kept, 0x20)
    starts = kept + np.arange(len(kept))
    grams = []
    for size in GRAM_SIZES:
        code = blanks[: max(0, len(blanks) - size + 1)].copy()
        for k in range(1, size):
            code = (code << np.uint32(8)) | blanks[k : k + len(code)]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size) >> np.uint32(16)
        grams.append(np.pad(code, (0, len(blanks) - len(code)), constant_values=0))
    return np.stack(grams, axis=1), starts


@dataclass(frozen=True)
class LanguageCode:
    """Codewords (languages x bits, +1 or -1), bit classifiers (buckets x bits) and how far to trust each bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its score from 0 to 1, whether the runner-up is about as near, and the distance to the best one."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.codewords[None])
        distance = (loss * self.trust[None]).sum(axis=2)
        gain = np.exp(4 * (distance.min(axis=1, keepdims=True) - distance))
        score = gain / gain.sum(axis=1, keepdims=True)
        ranked = np.sort(score, axis=1)
        close = ranked[:, -2] > 0.8 * ranked[:, -1] if len(self.languages) > 1 else np.zeros(len(score), dtype=bool)
        return distance.argmin(axis=1), score.max(axis=1), close, distance.min(axis=1)


def codewords(n: int) -> np.ndarray:
    """``n`` rows of a Hadamard matrix without its constant column."""
    rows = np.ones((1, 1), dtype=np.float32)
    while len(rows) < max(2, n):
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[:n, 1:]


def language_code(counts: dict[str, np.ndarray]) -> LanguageCode:
    """Bit classifiers from each language's n-gram counts.

    A bit's classifier adds up, over a text's n-grams, the log-odds of the n-gram
    under the languages with a 1 against those with a 0.  Margins are scaled to
    average 1 on training text.
    """
    languages = sorted(counts)
    words = codewords(len(languages))
    share = np.stack([(counts[lang] + 0.5) / (counts[lang].sum() + 0.5 * BUCKETS) for lang in languages])
    weights = np.zeros((BUCKETS, words.shape[1]), dtype=np.float32)
    for bit in range(words.shape[1]):
        one = words[:, bit] > 0
        if one.any() and not one.all():
            weights[:, bit] = np.log(share[one].mean(axis=0)) - np.log(share[~one].mean(axis=0))
    expected = (share @ weights) * words  # of each language's text, towards its own codeword
    scale = np.maximum(np.abs(expected).mean(axis=0), 1e-9)
    expected = np.maximum(expected / scale, 0.05)
    return LanguageCode(languages, words, (weights / scale * 3).astype(np.float32), expected / expected.sum(axis=1, keepdims=True) * 3)


def learn(labelled: DataFrame) -> LanguageCode | None:
    """Fits the code on every row of ``labelled`` (``text``, ``lang``); None if no row has both."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, end, data, offsets in byte_slices(batch["text"]):
                grams, starts = gram_buckets(data, offsets)
                for lang in set(names[first:end]):
                    own = np.repeat(names[first:end] == lang, np.diff(starts))
                    total = seen.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                    total += np.bincount(grams[: len(own)][own].ravel(), minlength=BUCKETS)
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    summed = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for lang, own in summed.toPandas().groupby("lang"):
        counts[lang] = np.bincount(own["bucket"], own["n"], BUCKETS)
    return language_code(counts) if counts else None


def with_language(docs: DataFrame, code: LanguageCode | None, column: str = "language") -> DataFrame:
    """Adds (or replaces) a struct column: ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``distance``, from the whole ``text``.

    A null text, a text without letters, or any text if nothing was learned gives
    ``und`` with score 0.  ``distance`` is how far the text is from the nearest codeword.  Rows and their other columns stay as they are.
    """
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.withColumn(column, F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), (~known).alias("ambiguous"), F.lit(0.0).alias("distance")))
    if code is None:
        return rows
    shared = docs.sparkSession.sparkContext.broadcast(code)  # one weight per n-gram bucket and bit

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for first, end, data, offsets in byte_slices(batch["text"]):
                grams, starts = gram_buckets(data, offsets)
                total = sum(np.add.reduceat(model.weights[g], starts[:-1], axis=0) for g in grams.T)
                best, score, close, distance = model.decode(total / (np.diff(starts)[:, None] * len(GRAM_SIZES)))
                part = batch.slice(first, end - first)
                blank = part[column].field("ambiguous").to_numpy(zero_copy_only=False)
                found = pa.StructArray.from_arrays(
                    [pa.array(names[np.where(blank, -1, best)]), pa.array(np.where(blank, 0.0, score)), pa.array(close | blank), pa.array(np.where(blank, 0.0, distance))],
                    ["lang_pred", "score", "ambiguous", "distance"],
                )
                at = part.schema.get_field_index(column)
                yield pa.RecordBatch.from_arrays([found if k == at else c for k, c in enumerate(part.columns)], part.schema.names)

    return rows.mapInArrow(predict, rows.schema)


def predict_language(docs: DataFrame, code: LanguageCode | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every row, as ``with_language`` finds them."""
    rows = with_language(docs.select(F.col("doc_id").cast("long"), "text"), code)
    return rows.select("doc_id", "language.lang_pred", "language.score", "language.ambiguous")


def _length_class() -> F.Column:
    """Texts up to four times as long as each other; short ones lie farther from every codeword."""
    return F.floor(F.log2(F.octet_length("text") + 1) / 2)


def distance_limits(labelled: DataFrame, column: str = "language", share: float = 0.9999, slack: float = 1.1) -> dict[int, float]:
    """How far texts of a known language lie from their codeword at most, by length, from rows that ``with_language`` completed.

    A few odd texts (1 - ``share``) do not count, and ``slack`` leaves room for texts like the others.
    """
    far = F.percentile_approx(f"{column}.distance", share, 100_000) * slack
    known = labelled.filter(F.col(column)["lang_pred"] != UNDETERMINED)
    return {r["length"]: r["far"] for r in known.groupBy(_length_class().alias("length")).agg(far.alias("far")).collect()}


def in_known_language(limits: dict[int, float], column: str = "language") -> F.Column:
    """Whether a row that ``with_language`` completed has letters and is no farther from its codeword than ``limits`` allow."""
    limit = F.lit(float("inf"))
    for length, far in limits.items():
        limit = F.when(_length_class() == length, far).otherwise(limit)
    return (F.col(column)["lang_pred"] != UNDETERMINED) & (F.col(column)["distance"] <= limit)
