import os
import random

from tokenizers import Tokenizer

from ledgerline.llm.token_counts import token_counts

from .texts import ODD_TEXTS, documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer_library(spark):
    rng = random.Random(1)
    signs = "ab Z9.\n\t'sé東👍​==__  "
    texts = ODD_TEXTS + [sentence(rng, 200) for _ in range(20)] + ["".join(rng.choice(signs) for _ in range(300)) for _ in range(200)]
    library = Tokenizer.from_file(PATH)
    rows = token_counts(documents(spark, texts), PATH, limit=50).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), expected, expected > 50), text[:80]


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = token_counts(documents(spark, ["same text"] * 3, [7, 7, None]), PATH).collect()
    assert [r["n_tokens"] for r in rows] == [2, 2, 2]
    assert token_counts(documents(spark, []), PATH).count() == 0
