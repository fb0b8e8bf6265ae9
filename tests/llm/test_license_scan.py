import re

from ledgerline.llm.license_notices import NOTICES, PHRASES
from ledgerline.llm.license_scan import find_licenses

from .texts import ODD_TEXTS, documents

TEXTS = [
    *ODD_TEXTS,
    "Released under the MIT License.\nother text",
    "the mit-license, the (MIT)  License and éMIT license; GNU General\nPublic License",
    "x\nThis work, is licensed under a Creative Commons Attribution 4.0 International\nlast",
    "Permission is hereby granted, free of charge, to any person obtaining copy of this software and associated documentation",
    "licensed works of a general nature, public or not, under a license",
]


def words_of(text: str) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_labels(text: str, containment: float) -> set[str]:
    labels, own = set(), words_of(text)
    for start in range(len(own)):
        held = []
        for label, notice in NOTICES:
            words = set(words_of(notice))
            shared = words & set(own[start : start + 2 * len(words_of(notice))])
            if own[start] in words and len(shared) >= containment * len(words) - 1e-9:
                held.append((label, shared))
        labels |= {label for label, shared in held if not any(shared < other for _, other in held)}
    return labels


def test_phrases_and_notices_equal_a_plain_scan(spark):
    rows = find_licenses(documents(spark, TEXTS), containment=0.8).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        words = words_of(text)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        base = {label for _, label in places}
        assert (row["n_words"], row["n_base"]) == (len(words), len(starts)), text[:80]
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted(base))
        assert row["labels"] == ",".join(sorted(base | plain_labels(text, 0.8)))
        assert (row["score"] > 0) == bool(plain_labels(text, 0.8))
    assert sum(bool(r["labels"]) for r in rows) == 4


WRAPPED = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
    "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:",
    "isc": " * Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted, provided that the above",
}


def test_notices_are_found_however_they_are_wrapped(spark):
    texts = [*WRAPPED.values(), *(re.sub(r"[\s#*]+", "\n", text) for text in WRAPPED.values())]
    found = {r["doc_id"]: r["labels"] for r in find_licenses(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == [*WRAPPED] * 2


def test_every_notice_of_a_line_is_found(spark):
    texts = [
        "Released under the BSD License. Text licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC 4.0",
        " and ".join(text.replace("\n", " ") for text in WRAPPED.values()),
    ]
    rows = find_licenses(documents(spark, texts + texts[:2], [0, 1, 2, None, None])).collect()
    found = {r["doc_id"]: set(r["labels"].split(",")) for r in rows}
    assert found[1] == {"cc-by-nc"}
    assert found[0] == {"bsd", "cc-by-nc"}
    assert found[2] == {*WRAPPED}
    assert found[None] == found[0]


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = find_licenses(documents(spark, [TEXTS[-5], TEXTS[-5], TEXTS[-5], "a"], [3, 3, None, None])).collect()
    assert len(rows) == 4
    assert find_licenses(documents(spark, [])).count() == 0
