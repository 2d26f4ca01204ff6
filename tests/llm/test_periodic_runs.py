"""Runs in texts, against trying every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnlens.llm import periodic_runs
from churnlens.llm.words import mixed
from tests.llm.texts import clashing, frame, made_up, words


def every_period(text: list) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of all runs, by trying each period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(text) // 2 + 1):
        start = None
        for i in range(len(text) - period + 1):
            same = i + period < len(text) and text[i] == text[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def nested(rng: random.Random, depth: int) -> list[int]:
    """Repeats of repeats, cut off anywhere."""
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
    block = nested(rng, depth - 1)
    text = block * rng.randrange(1, 9) + block[: rng.randrange(len(block) + 1)]
    return text + nested(rng, depth - 1) if rng.random() < 0.5 else text


@pytest.mark.parametrize("seed", range(4))
def test_all_runs_of_random_and_nested_texts(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = [nested(rng, rng.randrange(4))[:300] if rng.random() < 0.8 else [rng.randrange(2) for _ in range(rng.randrange(90))]
                 for _ in range(rng.randrange(1, 5))]
        first = np.cumsum([0, *map(len, texts)])
        numbers = mixed(np.array([w for t in texts for w in t], np.int64) + 1)
        wanted = [(a + at, b + at, q) for at, t in zip(first.tolist(), texts) for a, b, q in every_period(t)]
        assert [tuple(r) for r in periodic_runs.runs_of(numbers, first).tolist()] == wanted


def test_documents_keep_one_period_of_each_run(spark):
    chant = "up and down and " * 9
    rows = [*made_up(), (900, f"They go {chant}then home", "en", "a", 0), (901, chant[:20] * 2, "en", "a", 0)]
    found = periodic_runs.collapse_runs(clashing(frame(spark, rows))).select("text", "periodic").collect()
    assert len(found) == len(rows)
    for text, periodic in map(tuple, found):
        own = words(text)
        if len(own) > 1000:
            continue
        runs = [r for r in every_period(own) if r[1] - r[0] >= 12]
        assert [(r["start"], r["start"] + r["length"], r["period"]) for r in periodic["runs"]] == runs
        gone = {i for a, b, q in runs for i in range(a + q, b)}
        assert periodic["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert periodic["n_words"] == len(own)
    (long,) = [p for t, p in map(tuple, found) if t == "ha " * 3000]
    assert long["collapsed"] == "ha" and [tuple(r) for r in long["runs"]] == [(0, 3000, 1)]


def test_summary_of_texts_without_runs_and_of_no_texts(spark):
    (row,) = periodic_runs.run_summary(frame(spark, [(1, None, "en", "a", None)])).collect()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(row) == (1, 0, None, None, None, None, empty, empty)
    assert periodic_runs.run_summary(frame(spark).limit(0)).count() == 0
