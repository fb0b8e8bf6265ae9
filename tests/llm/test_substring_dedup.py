import hashlib
import random

import numpy as np
import pytest

from ledgerline.llm import substring_dedup
from ledgerline.llm.substring_dedup import remove_repeats, repeated_slots, slots_for

from .texts import ODD_TEXTS, documents, sentence


def plain_removal(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                covered[k : k + size] = [True] * size
            seen.add(window)
        out[doc_id] = len(words), sum(covered), b" ".join(w for w, c in zip(words, covered, strict=True) if not c)
    return out


# 64 slots let every window through.
@pytest.mark.parametrize(("size", "fewest_slots"), [(20, 1 << 20), (20, 1 << 15), (20, 64), (20, 33_333), (5, 1 << 18), (1, 1 << 18)])
def test_equals_looking_up_every_window(spark, monkeypatch, size, fewest_slots):
    monkeypatch.setattr(substring_dedup, "FEWEST_SLOTS", fewest_slots)
    rng = random.Random(size)
    passages = [sentence(rng, n) for n in (19, 20, 21, 60, 400)]
    texts = [*ODD_TEXTS, "same " * 70]
    for _ in range(60):
        texts.append(" ".join(rng.choice(passages) if rng.random() < 0.3 else sentence(rng, 30) for _ in range(6)))
    texts += [texts[-1]] * 5 + [passages[1], passages[1] + " more"]
    ids = rng.sample(range(1000), len(texts))
    expected = plain_removal(dict(zip(ids, texts, strict=True)), size)
    rows = remove_repeats(documents(spark, texts, ids), size, most_sketch_bytes=0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, n_removed, kept = expected[r["doc_id"]]
        assert (r["n_words"], r["n_removed"], r["kept_text"]) == (n_words, n_removed, kept.decode())
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_missing_ids_come_last_and_an_empty_table_is_fine(spark):
    text = " ".join(map(str, range(30)))
    rows = remove_repeats(documents(spark, [text, text], [None, 9])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {9: 0, None: 30}
    assert remove_repeats(documents(spark, [])).count() == 0


def test_the_sketch_grows_with_the_corpus_up_to_its_limit(spark):
    rng = random.Random(3)
    docs = documents(spark, [sentence(rng, 2000) for _ in range(120)]).cache()
    width = slots_for(docs, 1 << 30)
    assert width > substring_dedup.FEWEST_SLOTS
    full = np.unpackbits(repeated_slots(docs, 20, width)).mean()
    assert full < 0.05  # slots that let a window through although no text is repeated
    assert slots_for(docs, 20_000) == 80_000
    assert slots_for(documents(spark, []), 1 << 30) == substring_dedup.FEWEST_SLOTS
