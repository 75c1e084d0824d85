"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from rxflow.llm.phrases import find_collocations


def brute_force(rows, longest, least):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    wanted = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *words), a in wanted.items():
        if any(
            100 * b >= 50 * a and len(other) > len(words) and any(other[i : i + len(words)] == words for i in range(len(other)))
            for (code, *other), b in wanted.items()
            if code == lang
        ):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang, " ".join(words)] = (a, l, r, total[lang], score)
    return found


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_equals_counting_every_phrase(spark, longest):
    draw = random.Random(4)
    vocabulary = ["a", "B", "ß", "É", "x\x00y", "new", "York", "city", "🙂", "\xa0", "-"]
    rows = [(None, None), ("en", ""), ("en", " \t.,"), (None, "a b a b a b a b a b"), ("en", "x " * 3000)]
    for _ in range(150):
        words = draw.choices(vocabulary, k=draw.randint(1, 30))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " ! ", "\r\n"]) for w in words)
        rows.append((draw.choice(["en", "de", None]), text + draw.choice(["", "new york city"])))
    frame = spark.createDataFrame([(k, *row, "clash") for k, row in enumerate(rows)], "doc_id int, lang string, text string, phrase string")
    found = {(r["lang"], r["phrase"]): tuple(r)[2:] for r in find_collocations(frame, longest, 5).collect()}
    assert found == brute_force(rows, longest, 5)
    assert find_collocations(frame.limit(0), longest, 5).count() == 0
