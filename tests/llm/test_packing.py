import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.packing import Plan, WordEncoder, pack

from .texts import ODD_TEXTS, documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_has_one_place_and_sequences_are_full(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [sentence(rng, rng.randrange(1, 150)) for _ in range(300)] + [sentence(rng, 900)] * 2
    tokenizer = Tokenizer.from_file(PATH)
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    rows = pack(documents(spark, texts), PATH, capacity=256, end_id=0).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, own in ids.items():
        found = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in found] == list(range(-(-len(own) // 256)))
        for r in found:
            part = own[r["start"] : r["start"] + r["length"]]
            assert r["start"] == 256 * r["piece"] and len(part) == r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(part, dtype="<u4").tobytes())
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 256 + 1


def test_plans_waste_little_on_any_mix_of_lengths():
    rng = np.random.default_rng(6)
    for low, high, n in ((1, 2048, 5000), (600, 1100, 3000), (1, 50, 4000), (2048, 2049, 7), (1, 2, 1)):
        lengths, counts = np.unique(rng.integers(low, high, n), return_counts=True)
        plan = Plan(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 2048)
        used = defaultdict(int)
        for length, _, count, first, _ in plan.places:
            for k in range(first, first + count):
                used[k] += length
        assert len(used) == plan.sequences and max(used.values()) <= 2048
        assert sum(used.values()) == int((lengths * counts).sum())
        bound = max(-(-sum(used.values()) // 2048), int(counts[lengths > 1024].sum()))
        if low > 512:  # no sequence holds four pieces, and only so many can hold three
            totals = np.cumsum(np.repeat(lengths, counts))[2::3]
            bound = max(bound, (n - int((totals <= 2048 * np.arange(1, len(totals) + 1)).sum())) // 2)
        assert plan.sequences <= 1.05 * bound + 1


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = pack(documents(spark, ["same"] * 3, [5, 5, None]), PATH).collect()
    assert sorted(r["offset"] for r in rows) == [0, 2, 4]
    assert pack(documents(spark, []), PATH).count() == 0


def test_words_get_the_ids_of_the_whole_tokenizer():
    rng = random.Random(8)
    signs = [*"abAB09 '<|>sÀÉßÿ÷×µº.,!-_\x00\x7f\x85\xa0\u0301İΣσ東½\t\n", "'ll", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", "e\u0301"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(PATH)
    found = WordEncoder(PATH).encode([t.encode() for t in texts])
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
