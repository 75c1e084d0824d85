"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import pytest

from rxflow.llm.spelling_variants import document_words, group_spellings


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(words):
    n = {w: k for w, k in Counter(w for w in words if w and len(w) >= 5).items() if k >= 3}
    found = {}
    for word in n:
        near = sorted((-n[w], w) for w in n if one_edit(word, w))
        best = near[0] if near and -near[0][0] >= 2 * n[word] else None
        found[word] = (best and best[1], n[word], len(near), best and -best[0])
    roots = {}
    for word in n:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {w: (form, roots[w], k, near, form_n) for w, (form, k, near, form_n) in found.items()}


@pytest.mark.parametrize("letters", ["ab", "abcdeé🙂"])
def test_equals_comparing_all_pairs(spark, letters):
    draw = random.Random(2)
    words = [None, "", "abcd", "aaaaa" * 800, "aaaaa" * 800 + "a"] * 3
    for _ in range(120):
        base = "".join(draw.choices(letters, k=draw.randint(4, 11)))
        for _ in range(6):
            at = draw.randrange(len(base))
            base = draw.choice([base, base[:at] + base[at + 1 :], base[:at] + draw.choice(letters) + base[at + draw.randint(0, 1) :]])
            words += [base] * draw.choice([1, 3, 3, 5, 12, 40])
    frame = spark.createDataFrame([(w, "clash") for w in words], "word string, form string")
    found = {r["word"]: tuple(r)[1:] for r in group_spellings(frame).collect()}
    assert found == brute_force(words)
    assert group_spellings(frame.limit(0)).count() == 0


def test_runs_of_letters(spark):
    texts = [None, "", "12 3", "Über-ÉTÉ naïve2x", "a\tB\nœuvre"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r["word"] for r in document_words(frame).collect()] == ["Über", "ÉtÉ", "naïve", "x", "a", "b", "uvre"]
