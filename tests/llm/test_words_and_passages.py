"""Repeated passages against a direct comparison of all windows. Texts are made up of random words."""

import random
import re
from collections import Counter

import numpy as np

from touchline.llm import wordhash
from touchline.llm.repeated_spans import WINDOW, _stretches, without_repeated_spans


def _expected(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in split for i in range(len(w) - WINDOW + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - WINDOW + 1):
            if seen[tuple(w[i : i + WINDOW])] > 1:
                gone.update(range(i, i + WINDOW))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def _texts():
    draw = random.Random(3)
    vocabulary = ["of", "the", "été", "x", "North", "9", "größe", "--", "日本"] + [f"w{i}" for i in range(60)]
    words = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passages = [words(n) for n in (34, 35, 36, 50, 57, 58, 90, 300)]
    texts = [None, "", " \n\t ", "one", "same " * 200, "same " * 34, "a b " * 60, "lone " * 40, "u v w " * 13]
    for i in range(60):
        own = words(draw.randrange(80))
        for _ in range(draw.randrange(4)):
            passage = draw.choice(passages)
            cut = draw.randrange(len(passage) // 2)
            own += passage[cut : len(passage) - draw.choice((0, 0, 3))] + words(draw.randrange(30))
        texts.append(draw.choice((" ", "\n", " \t")).join(own))
    return texts + texts[10:14]


def test_repeated_windows_are_removed_and_nothing_else(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_spans(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _expected(texts)


def test_repeated_rows_and_an_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, long), (1, long), (None, "short"), (1, "other text")], "doc_id long, text string")
    assert sorted(r.n_removed for r in without_repeated_spans(docs).collect()) == [0, 0, 40, 40]
    assert without_repeated_spans(docs.limit(0)).count() == 0


def test_second_hashes_tell_apart_what_the_first_do_not():
    base = wordhash._WORD_BASE
    words = np.array([5, 9, 5 + base, 8], dtype=np.uint64)  # 5 + 9 * base = (5 + base) + 8 * base
    starts = np.array([0, 2])
    (one, other), (proof, other_proof) = (stretches.between(starts, starts + 2) for stretches in _stretches(words))
    assert one == other and proof != other_proof
