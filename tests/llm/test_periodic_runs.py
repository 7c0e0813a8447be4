"""Periodic runs of words in made-up texts, against a search that tries every period at every place."""

from __future__ import annotations

import numpy as np

from stormgrid.llm.periodic_runs import PRIME, collapse_runs, squared_differences

random = np.random.default_rng(9)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)  # a multiple of a run's period gives the same stretch
            i = max(i, j) + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts() -> list[str | None]:
    """Texts of few different words, most with a planted repetition."""
    texts = [None, "", " \n", "a " * 5, "a " * 6, "one\ttwo\n" * 4, "é ü\x0b" * 700 + "end", " ".join("abacabad" * 3)]
    for n in random.integers(1, 150, 150).tolist():
        words = random.choice(list("abcdefgh")[: random.integers(2, 9)], n)
        at, period = random.integers(0, n), random.integers(1, n // 3 + 2)
        texts.append(" ".join(w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)))
    return texts


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id bigint, text string, runs string, start bigint").repartition(4)
    total = 0
    for doc_id, runs, collapsed in collapse_runs(docs).collect():
        words = (texts[doc_id] or "").split()
        wanted = plain_runs(words)
        dropped = {i for start, length, q in wanted for i in range(start + q, start + length)}
        assert sorted(map(tuple, runs)) == list(map(tuple, runs)) or len(runs) < 2
        assert sorted(map(tuple, runs)) == wanted
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(wanted)
    assert total > 100


def test_rows_without_ids_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    rows = collapse_runs(spark.createDataFrame([(None, "x y " * 9), (1, "x " * 9), (1, "x")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["collapsed"]) for r in rows) == [(0, "x y"), (1, "x"), (1, "x")]
    assert collapse_runs(spark.createDataFrame([], schema)).count() == 0


def test_squared_differences_are_exact():
    windows = random.integers(0, 1 << 20, (5, 64)).astype(np.uint64)
    plain = [[sum((int(w[j]) - int(w[j + d])) ** 2 for j in range(32)) % PRIME for d in range(1, 33)] for w in windows]
    assert squared_differences(windows).tolist() == plain
