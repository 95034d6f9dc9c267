"""Spelling variants against a brute-force comparison of every two words (all made up for the tests)."""

import random

import pytest

from pubshare.llm import spellings

DOCUMENTS = [(1, "Märkte markte MARKTE markt Äpfel äpfel apfel"), (2, None), (3, ""), (4, "12 -- ☃"), (5, "x×÷y"),
             (6, "stone stones stone stones, stoned stone"), (6, "stone stones stone stones, stoned stone")]


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, times):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(w, word)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        form = form if form is not None and counts[form] >= times * n else None
        rows[word] = (n, form, len(near), counts.get(form))
    for word, (n, form, n_near, form_n) in rows.items():
        root = word
        while rows[root][1] is not None:
            root = rows[root][1]
        yield word, n, form, root, n_near, form_n


@pytest.mark.parametrize("shard", [20_000, 7])
def test_groups_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(spellings, "SHARD", shard)
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(900)} | {"a" * 300, "a" * 301}
    counts = {w: draw.choice([1, 1, 2, 5, 5, 25, 130]) for w in words}
    got = spellings.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"), times=5)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(counts, 5))


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(*row, 7) for row in DOCUMENTS], "doc_id long, text string, word int")
    counts = {r["word"]: r["n"] for r in spellings.vocabulary(spellings.letter_runs(docs), 1, 1).collect()}
    assert counts == {"märkte": 1, "markte": 2, "markt": 1, "Äpfel": 1, "äpfel": 1, "apfel": 1, "x×÷y": 1,
                      "stone": 6, "stones": 4, "stoned": 2}
    assert spellings.spelling_groups(spellings.vocabulary(spellings.letter_runs(docs.limit(0)))).count() == 0
