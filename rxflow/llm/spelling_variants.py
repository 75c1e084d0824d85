"""Grouping words that differ by one letter, by composing automata.

Two words that are one edit apart share their first half or their second half. Each half is therefore an initial
state, and Spark deals the vocabulary out by it: once by first halves, and once by second halves with the words
read backwards. In a task, all that may follow an initial state is one minimised acceptor. It is composed with a
transducer that copies letters, makes one edit and copies again, and with the acceptor once more. What the
composition accepts are the pairs of words one edit apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import ascii_lower, materialise

MIN_LENGTH = 5
MIN_COUNT = 3
# States of an acceptor that are remembered for sharing before a new one is begun.
MAX_STATES = 500_000


class Acceptor:
    """Minimised acyclic automata that share their states, one initial state per added list of words.

    A state knows how many words it accepts, so a path tells the number of a word in its sorted list.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.accepts: list[int] = []

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        state = self.known.get(key)
        if state is None:
            state = self.known[key] = len(self.final)
            number, found = int(final), {}
            for letter, target in arcs:
                found[letter] = (target, number)
                number += self.accepts[target]
            self.final.append(final)
            self.arcs.append(found)
            self.accepts.append(number)
        return state

    def add(self, words: list[str]) -> int:
        """Initial state that accepts `words`, which are sorted and distinct."""
        path: list[tuple[bool, list[tuple[str, int]]]] = [(False, [])]
        before = ""

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                state = self._state(*path.pop())
                path[-1][1].append((before[len(path) - 1], state))

        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            close(shared)
            path += [(False, []) for _ in range(len(word) - shared)]
            path[-1] = (True, path[-1][1])
            before = word
        close(0)
        return self._state(*path[0])

    def _after_edit(self, p: int, i: int, q: int, j: int, but: str) -> Iterator[tuple[int, int]]:
        """Pairs that go on alike from the states `p` and `q`; their first letter is not `but`."""
        todo = [(p, i, q, j)]
        while todo:
            p, i, q, j = todo.pop()
            if p == q:
                yield from zip(range(i, i + self.accepts[p]), range(j, j + self.accepts[p]), strict=True)
                continue
            if self.final[p] and self.final[q]:
                yield i, j
            other = self.arcs[q]
            for letter, (target, number) in self.arcs[p].items():
                if letter in other and letter != but:
                    to, at = other[letter]
                    todo.append((target, i + number, to, j + at))
            but = ""

    def one_edit_apart(self, start: int) -> Iterator[tuple[int, int]]:
        """Numbers of any two words accepted from `start` that are one edit apart, each pair once.

        A letter taken out of a run of equal letters counts as the last of the run.
        """
        todo = [(start, 0)]
        while todo:
            state, i = todo.pop()
            if self.accepts[state] < 2:
                continue
            arcs = list(self.arcs[state].items())
            for k, (letter, (target, number)) in enumerate(arcs):
                todo.append((target, i + number))
                yield from self._after_edit(target, i + number, state, i, letter)
                for _, (to, at) in arcs[k + 1 :]:
                    yield from self._after_edit(target, i + number, to, i + at, "")


def near_words(acceptor: Acceptor, side: str, half: int, rests: list[str], words: list[str], counts: list[int]) -> Iterator[tuple[str, int, int, str]]:
    """For one initial state: each word, how many words are near it, and the most frequent one with its count.

    Pairs that another initial state finds too are left to it.
    """
    near: dict[int, int] = {}
    best: dict[int, int] = {}
    guest = 2 * half + 2
    for i, j in acceptor.one_edit_apart(acceptor.add(rests)):
        a, b = words[i], words[j]
        if len(a) == len(b) == guest or (side == "s" and a[:half] == b[:half]):
            continue
        for own, other in ((i, j), (j, i)):
            near[own] = near.get(own, 0) + 1
            held = best.get(own)
            if held is None or (-counts[other], words[other]) < (-counts[held], words[held]):
                best[own] = other
    return ((words[k], n, counts[best[k]], words[best[k]]) for k, n in near.items())


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """near_words() of batches sorted by initial state; the words of one may go on in the next batch."""
    acceptor = Acceptor()
    key, rows = None, ([], [], [])

    def found(now: tuple | None) -> Iterator[tuple[str, int, int, str]]:
        return near_words(acceptor, now[0], now[1], *rows) if len(rows[0]) > 1 else iter(())

    for batch in batches:
        out: list[tuple[str, int, int, str]] = []
        for *state, rest, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state != key:
                out += found(key)
                key, rows = state, ([], [], [])
                if len(acceptor.final) > MAX_STATES:
                    acceptor = Acceptor()
            for column, value in zip(rows, (rest, word, n), strict=True):
                column.append(value)
        yield _near_batch(out)
    yield _near_batch(list(found(key)))


def _near_batch(rows: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else repeat((), 4)
    kinds = [("word", pa.string()), ("near", pa.int64()), ("near_n", pa.int64()), ("near_word", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)], schema=pa.schema(kinds))


def letter_runs(text: Column) -> Column:
    """Maximal runs of letters in `text`, with A-Z in lower case; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[^a-zÀ-ÿ]+"), "")


def link_near_words(vocabulary: DataFrame) -> DataFrame:
    """`word`, `n_near` and `best` (-n, word) of the words of `vocabulary` (word, n) that have a near word."""
    length = F.length("word")
    own = F.floor(length / 2).cast("int")
    halves = F.when(length % 2 == 0, F.array(own, own - 1)).otherwise(F.array(own))
    halved = vocabulary.select("word", "n", F.explode(halves).alias("half"))
    first = F.struct(F.lit("p").alias("side"), F.expr("left(word, half)").alias("start"), F.expr("substring(word, half + 1)").alias("rest"))
    second = F.struct(
        F.lit("s").alias("side"),
        F.expr("right(word, half)").alias("start"),
        F.expr("reverse(left(word, length(word) - half))").alias("rest"),
    )
    dealt = halved.select("word", "n", "half", F.explode(F.array(first, second)).alias("at"))
    states = dealt.select("at.side", "half", "at.start", "at.rest", "word", "n")
    order = ["side", "half", "start", "rest"]
    found = states.repartition("side", "half", "start").sortWithinPartitions(*order).mapInArrow(
        _compose, "word string, near bigint, near_n bigint, near_word string"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))


def find_roots(forms: DataFrame) -> DataFrame:
    """`word` and `root` of the rows of `forms` (word, form), where no chain of forms leads back to itself.

    Every round doubles how far a word looks ahead.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if not moved.where("next is not null").limit(1).count():
            return roots


def group_spellings(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Which words are rare spellings of more frequent ones, from a row per occurrence in `words` (word).

    Takes words of at least `min_length` (4 or more) code points that occur `min_count` times. Two are near if they
    differ by one inserted, deleted or replaced code point. Returns per word `n`, the number `n_near` of near words,
    and as `form` the near word of largest n (ties: the smallest), if it has at least twice the word's n, with its
    `form_n`; `root` is where following forms ends. Null words are left out; further columns are ignored.
    """
    if min_length < 4:
        raise ValueError("words of less than 4 letters share no half")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = materialise(counted)
    joined = vocabulary.join(link_near_words(vocabulary), "word", "left")
    is_form = -F.col("best.minus_n") >= 2 * F.col("n")
    linked = materialise(
        joined.select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = find_roots(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(documents: DataFrame) -> DataFrame:
    """`doc_id` and `word` of every run of letters in the texts of `documents`."""
    return documents.select("doc_id", F.explode(letter_runs(F.col("text"))).alias("word"))
