import os
import random
from collections import Counter
from itertools import product
from math import exp, log, log10

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.lattice_lm import WORD_START, Lattice, score_documents

from .texts import ODD_TEXTS, documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_a_word_gets_the_sum_over_all_its_segmentations():
    pieces = {WORD_START: -2.0, f"{WORD_START}a": -1.5, "a": -1.0, "b": -1.2, "ab": -0.7, "ba": -2.2, "aba": -3.0, "<0xC3>": -4.0, "<0xA9>": -5.0}
    lattice = Lattice(pieces)
    for word in ("a", "abab", "ababa", "aéb"):
        text, total = WORD_START + word, 0.0
        for cuts in product([False, True], repeat=len(text) - 1):
            edges = [0, *(k + 1 for k, cut in enumerate(cuts) if cut), len(text)]
            parts = [text[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in pieces or p == "é" for p in parts):
                total += exp(sum(-9.0 if p == "é" else pieces[p] for p in parts))
        assert lattice.log_probability(word) == pytest.approx(log(total))


@pytest.mark.parametrize("frequent_words", [0, 5, 1000])
def test_single_word_scores_equal_plain_counting(spark, frequent_words):
    rng = random.Random(8)
    texts = ODD_TEXTS + [sentence(rng, 60) for _ in range(30)]
    split = [[*"".join(c.lower() if c.isascii() else c for c in t or "").encode().split(), None] for t in texts]
    counts = Counter(w for k, own in enumerate(split) if k % 3 for w in own)
    total, different = sum(counts.values()), len(counts)
    rows = score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0, PATH, frequent_words).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = split[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + different + 1)) for w in own), rel=1e-9)
        assert r["score"] < 0


def test_nothing_to_learn_from_repeated_rows_and_an_empty_table(spark):
    rows = score_documents(documents(spark, ["a b", "a b", None], [1, 1, None]), F.lit(False), PATH).collect()
    assert len(rows) == 3 and {r["n_known"] for r in rows} == {0}
    assert score_documents(documents(spark, []), F.lit(True), PATH).count() == 0
