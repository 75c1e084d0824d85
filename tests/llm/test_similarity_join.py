"""The similarity join against comparing every pair of documents."""

import random

import pytest

from rxflow.llm.similarity_join import link_documents, one_of_each

SCHEMA = "doc_id bigint, text string, component_id string"


def brute_force(rows, length, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        found = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        sets[doc_id] = found or ({tuple(words)} if words else set())
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def made_up_texts():
    """Families of copies with some words changed, of many lengths, and odd rows."""
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE\ttwo", "É É", "é é", "a b c", "a b c d", "x " * 3000]
    for size in [*range(3, 30), 45, 60, 90, 130, 400]:
        base = draw.choices(vocabulary, k=size)
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, size // 40 + 1])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy[draw.choice([0, 0, 1]) :]))
    for k in range(60):  # a common line in unrelated texts, and pairs of quite different sizes
        own = [f"v{k}_{j}" for j in range(17)]
        texts += ["a line that very many of the documents share " + " ".join(own[:5]), " ".join(own[:12]), " ".join(own)]
    draw.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 60), (1, 70)])
def test_equals_comparing_all_pairs(spark, length, percent):
    rows = made_up_texts()
    documents = spark.createDataFrame([(d, t, "clash") for d, t in rows], SCHEMA)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(documents, length, percent).collect()}
    assert found == brute_force(rows, length, percent)


def test_repeated_rows_and_no_rows(spark):
    twice = spark.createDataFrame([(1, "a b c d e f", ""), (1, "a b c d e f", ""), (2, None, "")], SCHEMA)
    assert sorted(map(tuple, link_documents(twice).collect())) == [(1, 2, 1), (1, 2, 1), (2, 0, 2)]
    assert one_of_each(twice).count() == 3
    assert link_documents(twice.limit(0)).count() == 0
