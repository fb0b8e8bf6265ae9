import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm.simhash import anchors, links, near_duplicates

from .texts import ODD_TEXTS, documents, sentence


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS]
    for _ in range(12):
        base = sentence(rng, 400).split()
        for _ in range(6):
            own = list(base)
            for _ in range(rng.randrange(6)):
                own[rng.randrange(len(own))] = "edited"
            texts.append(" ".join(own))
    texts += [texts[-1]] * 30
    ids = rng.sample(range(10_000), len(texts))
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts, strict=True)}
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and component[b] < component[a]:
                    component[a], changed = component[b], True
    rows = near_duplicates(documents(spark, texts, ids)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", component[i]) for i in ids}
    assert len(set(component.values())) < len(set(prints.values()))


def test_near_fingerprints_always_meet_at_an_anchor():
    rng = np.random.default_rng(2)
    prints = rng.integers(-(1 << 63), 1 << 63, 2000)
    for threshold in (0, 1, 2, 3):
        bits = [np.int64(1) << rng.integers(0, 63, len(prints)) for _ in range(threshold)]
        near = prints.copy()
        for b in bits:
            near = near ^ b
        home = dict(zip(*anchors(prints, 0), strict=True))
        visits = set(zip(*(x.tolist() for x in anchors(near, threshold)), strict=True))
        assert len(home) == len(prints)
        assert all((row, anchor) in visits for row, anchor in home.items())


def test_missing_ids_repeated_rows_and_an_empty_table(spark):
    rows = near_duplicates(documents(spark, ["a b c", "a b c", "a b c", "q"], [4, 4, None, None])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in rows) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_visitors_of_anchors_are_never_gathered_for_a_broadcast(spark, capsys):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("first_id"))
    links(prints, threshold=2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_and_fingerprints_are_never_gathered_for_a_broadcast(spark, capsys):
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(words), *(" ".join([*words, f"end{k}"]) for k in range(20))]
    found = near_duplicates(documents(spark, texts))
    rows = found.collect()
    assert len({r["fingerprint"] for r in rows}) > len({r["component_id"] for r in rows})
    found.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    for key in ("fingerprint", "first_id"):
        assert f"SortMergeJoin [{key}#" in final and f"BroadcastHashJoin [{key}#" not in final
