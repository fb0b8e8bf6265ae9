import random

import numpy as np
import pytest

from ledgerline.llm.decontamination import aligned_share, benchmark_leaks

from .texts import ODD_TEXTS, documents


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def plain_share(item: list[int], passage: list[int]) -> float:
    best, rows = (0, 0), [[(0, 0)] * (len(passage) + 1)]
    for a in item:
        row = [(0, 0)]
        for k, b in enumerate(passage):
            score, same = rows[-1][k]
            step = (score + 2, same + 1) if a == b else (score - 1, same)
            ways = [step, (rows[-1][k + 1][0] - 1, rows[-1][k + 1][1]), (row[-1][0] - 1, row[-1][1])]
            row.append(max([w for w in ways if w[0] > 0], default=(0, 0)))
        rows.append(row)
        best = max(best, *row)
    return best[1] / len(item)


def test_alignment_equals_the_plain_recursion():
    rng = random.Random(3)
    for _ in range(300):
        item, passage = ([rng.randrange(4) for _ in range(rng.randrange(1, 14))] for _ in range(2))
        found = aligned_share(np.array(item), np.array(passage))[0]
        assert found == pytest.approx(plain_share(item, passage))


def test_whole_and_edited_copies_are_found_and_others_are_not(spark):
    rng = random.Random(9)
    items = [words(rng, 40) for _ in range(5)]
    edited = list(items[1])
    edited[7], edited[20] = "changed", "altered"
    edited.insert(30, "added")
    texts = [
        *ODD_TEXTS,
        " ".join(words(rng, 100) + items[0] + words(rng, 100)),
        " ".join(words(rng, 10) + edited),
        ", ".join(items[2]).upper(),
        " ".join(items[3][:20] + words(rng, 60)),
        " ".join(words(rng, 500)),
    ]
    first = len(ODD_TEXTS)
    rows = [(k, " ".join(own), 1) for k, own in enumerate(items)] + [(7, None, 1), (8, "too short", 1), (None, "", 1)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, doc_id int")
    for block_bytes in (1 << 20, 300):
        found = benchmark_leaks(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()
        assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 3) for r in found} == {(first, 0): 1.0, (first + 1, 1): 0.95, (first + 2, 2): 1.0}


def changed(item: list[str], places: tuple[int, ...]) -> str:
    return " ".join("changed" if k in places else word for k, word in enumerate(item))


@pytest.mark.parametrize("copies", [21, 1000])
def test_an_edited_passage_is_found_however_often_it_is_repeated(spark, copies):
    rng = random.Random(4)
    item = words(rng, 38)
    edited = changed(item, (4, 9, 14, 19, 24))  # fewer than half of the 5-word runs are left
    texts = [" ".join([*words(rng, 20), edited, *words(rng, 20)]) for _ in range(copies)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: round(r["similarity"], 3) for r in found} == dict.fromkeys(range(copies), round(33 / 38, 3))


def test_a_copy_that_kept_only_a_common_phrase_is_found(spark):
    rng = random.Random(5)
    item = words(rng, 38)
    phrases = [" ".join(words(rng, 20) + item[30:] + words(rng, 20)) for _ in range(100)]
    texts = [" ".join(item), changed(item, (4, 9, 14, 19, 24, 29)), *phrases]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: round(r["similarity"], 3) for r in found} == {0: 1.0, 1: round(32 / 38, 3)}


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven"
    benchmark = spark.createDataFrame([(1, text), (1, text)], "item_id long, text string")
    assert benchmark_leaks(documents(spark, [text] * 2, [3, None]), benchmark).count() == 4
    assert benchmark_leaks(documents(spark, []), benchmark).count() == 0
    assert benchmark_leaks(documents(spark, [text]), benchmark.limit(0)).count() == 0
