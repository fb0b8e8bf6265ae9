"""Secrets in whole texts: known shapes, and strings too random to be words.

Known shapes are assignments to names such as ``password``, access key ids and
long lower-case hexadecimal strings.  Beyond those, every long run of letters, digits and signs
that has a digit is a candidate.  A window slides over it; the window's counts of
each character change by one in and one out per step, and its Shannon entropy
with them.  A candidate whose highest entropy passes the limit of its character
class is a secret, unless the allow-list knows it.

Everything is a DataFrame expression on the row: no shuffle, no Python.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import match_places

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
# A whole run of 20 or more of these characters with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
# Character classes, tried in order, with the bits per character above which a window counts as random.
ENTROPY_LIMITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.7), (r"", 3.9))
# Placeholders, one identifier layout, and runs in keyboard or alphabet order.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]?|xxxx",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)0123456789|1234567890|abcdefghij|qwertyuiop",
)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    Null for a value shorter than the window.  With counts c of the window's characters the entropy is
    log2(w) - sum(c * log2(c)) / w, and a step changes the sum in two terms only.
    """
    chars = F.split(value, "")
    alphabet = F.array_distinct(chars)
    numbers = F.transform(chars, lambda c: F.array_position(alphabet, c).cast("int"))
    weight = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(window + 2)])

    def term(count: Column) -> Column:
        return F.element_at(weight, count + 1)

    # Each step knows the character that comes in and the one that goes out (0 before the window is full).
    moves = F.zip_with(
        numbers, F.concat(F.array_repeat(F.lit(0), window), numbers), lambda new, old: F.struct(new.alias("new"), F.coalesce(old, F.lit(0)).alias("old"))
    )

    def count_of(counts: Column, number: Column) -> Column:
        return F.element_at(counts, number)

    def shift(state: Column, move: Column) -> Column:
        out = F.when(move["old"] == 0, F.lit(0.0)).otherwise(
            term(count_of(state["counts"], F.greatest(move["old"], F.lit(1))) - 1) - term(count_of(state["counts"], F.greatest(move["old"], F.lit(1))))
        )
        held = count_of(state["counts"], move["new"]) - (move["new"] == move["old"]).cast("int")
        total = state["total"] + out + term(held + 1) - term(held)
        counts = F.transform(state["counts"], lambda c, k: c + (k + 1 == move["new"]).cast("int") - (k + 1 == move["old"]).cast("int"))
        seen = state["seen"] + 1
        least = F.when(seen >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"), seen.alias("seen"))

    # A null in front of the moves' tail would end the sum; only as many moves as characters count.
    moves = F.slice(moves, 1, F.size(numbers))
    start = F.struct(
        F.transform(alphabet, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least"), F.lit(0).alias("seen")
    )
    return F.aggregate(moves, start, shift, lambda s: F.lit(log2(window)) - s["least"] / window)


def is_random(value: Column) -> Column:
    """Whether a candidate passes its character class's limit and no allow-list pattern knows it."""
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY_LIMITS):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    known = F.lit(False)
    for pattern in ALLOWED:
        known = known | value.rlike(pattern)
    return ~known & F.coalesce(highest_entropy(value) >= limit, F.lit(False))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as structs of ``start``, ``kind_number``, ``end`` and ``match``, in that order.

    Places count characters from 0 and ends are exclusive.  A value that is
    both, say, assigned and hexadecimal is listed as both.
    """
    found = (
        match_places(text, ASSIGNMENT, keep=lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= 6),
        match_places(text, ACCESS_KEY),
        match_places(text, HEXADECIMAL),
        match_places(text, CANDIDATE, keep=is_random),
    )
    return F.array_sort(F.concat(*[_with_kind(places, k) for k, places in enumerate(found)]))


def _with_kind(places: Column, number: int) -> Column:
    return F.transform(
        places, lambda p: F.struct(p["start"].alias("start"), F.lit(number).alias("kind_number"), p["end"].alias("end"), p["match"].alias("match"))
    )


def _number_of(kind: str) -> Column:
    number = KINDS.index(kind)
    return F.size(F.filter("found", lambda s: s["kind_number"] == number)).cast("long").alias(f"n_{kind}")


def _listing(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind_number"] + 1), s["start"], s["end"])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every row's whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known shapes, ``n_entropy``
    the others; ``spans`` lists all as ``kind:start:end``, comma-joined in order, and
    ``base_sha256`` is the SHA-256 of the list of known shapes alone.  A null or
    empty text has none.  Repeated rows and rows without an id are scanned like any other.
    """
    found = docs.select(F.col("doc_id").cast("long"), secret_spans(F.coalesce("text", F.lit(""))).alias("found"))
    base = F.filter("found", lambda s: s["kind_number"] < 3)
    return found.select(
        "doc_id", *map(_number_of, KINDS[:3]), F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("found")).alias("spans"), _number_of("entropy")
    )


def redacted(text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping ones are replaced together.  Null stays null."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit(mask)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    spans = secret_spans(text)
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
