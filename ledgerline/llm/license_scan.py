"""License notices in whole texts, by phrases and by an exact set-similarity join.

The join finds every run of words that holds at least a given share of a notice's
different words.  A run is twice as long as the notice and goes on over line breaks, so it
does not matter how a notice is wrapped.  Words are put in order of their frequency in
the whole corpus, rarest first.  A run that holds enough of a notice must have one of
the notice's first few words in that order (prefix filter), so only the surroundings of
those words are compared.  The filter drops no run that reaches the threshold.

Everything is DataFrame work; no Python runs on the executors.  The notices are a
parameter of a few dozen sentences and are sent to all executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.license_notices import NOTICES, PHRASES
from ledgerline.llm.spans import match_places

# In ASCII only digits and letters belong to words; other characters always do.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: str) -> list[str]:
    return [w for w in re.split(f"{SEPARATOR}+", text.lower()) if w]


def _whole_words(words: Iterable[str]) -> str:
    """Matches any of the word sequences, in either case, where they stand as whole words."""
    return rf"(?i)(?<!{IN_WORD})(?:{'|'.join(words)})(?!{IN_WORD})"


def n_words(text: Column) -> Column:
    """The number of words; splitting leaves an empty string only before a first or after a last separator."""
    return F.size(F.array_remove(F.split(text, f"{SEPARATOR}+"), "")).cast("long")


def phrase_places(text: Column, phrases: Iterable[str]) -> Column:
    """Numbers of the words, from 0, at which any of the phrases begins."""
    places = [match_places(text, _whole_words([f"{SEPARATOR}+".join(_words(p))]), n_words) for p in phrases]
    return F.transform(F.concat(*places), lambda p: p["start"])


def word_order(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The vocabulary from the corpus's rarest word to its most frequent one."""
    words = docs.select(F.explode(F.split(F.lower("text"), f"{SEPARATOR}+")).alias("word")).filter(F.col("word").isin(sorted(vocabulary)))
    counts = {r["word"]: r["n"] for r in words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _around(words: Column, vocabulary: list[str], first: list[str], reach: int) -> Column:
    """``word`` and ``at`` of every word in ``first``, and those of the vocabulary's words ``near`` it, less than ``reach`` words away."""
    known = F.filter(F.transform(words, lambda w, k: F.struct(w.alias("word"), k.alias("at"))), lambda w: w["word"].isin(vocabulary))

    def places(known: Column) -> Column:
        numbered = F.transform(known, lambda w, k: F.struct(w["word"].alias("word"), w["at"].alias("at"), k.alias("k")))
        near = lambda w: F.slice(known, F.greatest(w["k"] + 2 - reach, F.lit(1)), F.lit(2 * reach))
        return F.transform(F.filter(numbered, lambda w: w["word"].isin(first)), lambda w: F.struct(w["word"], w["at"], near(w).alias("near")))

    # As a lambda's argument the known words are found once a text, not once a place.
    return F.flatten(F.transform(F.array(known), places))


def notice_runs(docs: DataFrame, notices: Iterable[tuple[str, str]], containment: float) -> DataFrame:
    """Every notice that a run of words holds to at least ``containment``.

    ``row`` tells rows apart that share a ``doc_id``; ``start`` is the run's first word (from 0),
    ``words`` are the notice's words in it and ``share`` is their share of the notice.
    """
    runs: dict[tuple[str, frozenset[str]], int] = {}
    for label, text in notices:
        key = (label, frozenset(_words(text)))
        runs[key] = max(runs.get(key, 0), 2 * len(_words(text)))
    order = word_order(docs, set().union(*(words for _, words in runs)))
    prefixes = []
    for (label, words), run in runs.items():
        ranked = [w for w in order if w in words]
        need = ceil(containment * len(ranked) - 1e-9)
        prefixes += [(word, label, ranked, need, run) for word in ranked[: len(ranked) - need + 1]]
    first = sorted({p[0] for p in prefixes})
    prefix = docs.sparkSession.createDataFrame(prefixes, "word string, label string, notice array<string>, need int, run int")

    words = F.split(F.lower("text"), f"{SEPARATOR}+")
    some = docs.filter(F.arrays_overlap(words, F.array(*map(F.lit, first))))
    places = _around(F.array_remove(words, ""), order, first, max(runs.values()))
    met = some.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.inline(places)).join(F.broadcast(prefix), "word")
    own = F.filter("near", lambda w: F.array_contains("notice", w["word"]) & (F.abs(w["at"] - F.col("at")) < F.col("run")))
    met = met.withColumn("near", own).filter(F.size(F.array_distinct(F.col("near")["word"])) >= F.col("need"))
    # A run begins with one of the notice's words.
    met = met.withColumn("start", F.explode(F.filter("near", lambda w: w["at"] <= F.col("at"))["at"]))
    inside = F.filter("near", lambda w: (w["at"] >= F.col("start")) & (w["at"] < F.col("start") + F.col("run")))
    met = met.withColumn("words", F.array_distinct(inside["word"])).filter(F.size("words") >= F.col("need"))
    return met.select("row", "doc_id", "start", "label", "words", (F.size("words") / F.size("notice")).alias("share"))


def find_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Iterable[tuple[str, str]] = NOTICES, containment: float = 0.8
) -> DataFrame:
    """License labels of every row's whole text.

    ``n_words`` counts words; ``n_base``, ``first_word`` and ``last_word`` tell how
    often and where the phrases stand (null places if nowhere), ``base_labels`` which.
    ``labels`` adds those of notices that a run of words holds to at least
    ``containment``, except where a notice that shares more words has all of the same ones; ``score``
    is the largest share of such a notice, 0 if there is none.  A null or empty text has no words.
    Rows that share an id, or have none, share the labels of their notices.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    by_label: dict[str, list[str]] = {}
    for phrase, label in phrases.items():
        by_label.setdefault(label, []).append(phrase)
    places = F.struct(*[phrase_places(F.col("text"), own).alias(label) for label, own in sorted(by_label.items())])
    base = docs.select("doc_id", n_words(F.col("text")).alias("n_words"), places.alias("places"))
    starts = F.concat(*[F.col("places")[label] for label in by_label])
    named = F.array_compact(F.array(*[F.when(F.size(F.col("places")[label]) > 0, F.lit(label)) for label in sorted(by_label)]))
    base = base.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        named.alias("named"),
    )
    match = F.struct("label", "words", "share")
    found = notice_runs(docs, notices, containment).groupBy("row", "doc_id", "start").agg(F.collect_set(match).alias("all"))

    def covered(n: Column) -> Column:
        return F.exists("all", lambda m: (F.size(m["words"]) > F.size(n["words"])) & (F.size(F.array_except(n["words"], m["words"])) == 0))

    best = found.select("doc_id", F.inline(F.filter("all", lambda n: ~covered(n))))
    best = best.groupBy(F.col("doc_id").alias("noticed_id")).agg(F.collect_set("label").alias("noticed"), F.max("share").alias("score"))
    return base.join(best, base["doc_id"].eqNullSafe(best["noticed_id"]), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", F.coalesce("noticed", F.array().cast("array<string>")))), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
