"""Document quality from rules that vote, weighed by how far each can be trusted.

Each rule looks at one measure of a text and says good, bad or nothing.  No rule decides
alone: over all documents, expectation-maximisation estimates how often each rule gives
each answer on good and on bad texts, without any labels, and the answers of all rules
then give the probability that a text is good.

The driver sees only how many documents gave each combination of answers: at most 3 to
the power of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import Words, followed_by, mixed, slices, window_hashes


class Rule(NamedTuple):
    """Good up to ``good``, bad from ``bad`` on, no answer between; on ``measure`` per ``of``."""

    name: str
    measure: str
    of: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "symbols", "words", 0.02, 0.15),
    Rule("odd words", "odd_words", "words", 0.2, 0.4),
    Rule("capitals", "capitals", "letters", 0.15, 0.5),
    Rule("exclamation marks", "exclamations", "words", 0.02, 0.3),
    Rule("repeated runs", "repeat_words", "words", 0.05, 0.15),
    Rule("repeated words", "echoes", "words", 0.02, 0.1),
    Rule("repeated lines", "dup_lines", "lines", 0.2, 0.5),
)
MEASURES = ("words", "word_chars", "symbols", "dup_lines", "repeat_words",
            "odd_words", "capitals", "letters", "exclamations", "echoes", "lines")


def _of(*chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer("".join(chars).encode(), np.uint8)] = True
    return table


_SYMBOL, _CAPITAL, _SMALL = _of("#*$%&|<>"), _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _of("abcdefghijklmnopqrstuvwxyz")
_FOREIGN = np.arange(256) >= 0x80
_END = _of(".,;:?!")


def _repeated(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether its text holds it twice, and whether it is a later one."""
    order = np.lexsort((np.arange(len(values)), values, text))
    same = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, twice = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    twice[order[:-1]] = same
    return twice | later, later


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    data, many = words.data, len(texts)

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[words.offsets])

    def words_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text[mask], minlength=many)

    text = words.text_of()
    numbers = words.hashes()
    out = {
        "words": words.counts(),
        "word_chars": per_text(words.inside & ((data & 0xC0) != 0x80)),
        "symbols": per_text(_SYMBOL[data]),
        "capitals": per_text(_CAPITAL[data]),
        "letters": per_text(_CAPITAL[data] | _SMALL[data]),
        "exclamations": per_text(data == 0x21),
    }
    # A plain word has small letters, but for a capital in front and a mark at its end.
    odd = np.concatenate([[0], np.cumsum(~(_SMALL | _FOREIGN)[data])])
    plain = odd[words.ends] - odd[words.starts] <= _CAPITAL[data[words.starts]].astype(int) + _END[data[words.ends - 1]]
    out["odd_words"] = words_per_text(~plain)
    echo = np.zeros(len(words), bool)
    echo[1:] = (numbers[1:] == numbers[:-1]) & (text[1:] == text[:-1])
    out["echoes"] = words_per_text(echo)

    start = np.flatnonzero(followed_by(words, 5))
    edge = np.zeros(len(words) + 6, np.int64)
    if len(start):
        again = start[_repeated(window_hashes(numbers, 5)[start], text[start])[0]]
        edge[again] += 1
        edge[again + 5] -= 1
    out["repeat_words"] = words_per_text(np.cumsum(edge)[: len(words)] > 0)

    breaks = np.flatnonzero(data == 0x0A)
    lines = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    first = np.searchsorted(words.starts, np.append(lines, len(data)))
    full = first[1:] > first[:-1]
    line_text = text[first[:-1][full]]
    ends = np.append(lines[1:], len(data))[full]
    ends -= (data[ends - 1] == 0x0A).astype(int)
    lines = lines[full]
    line_numbers = pa.array([data[a:b].tobytes() for a, b in zip(lines.tolist(), ends.tolist())], pa.binary())
    line_numbers = line_numbers.dictionary_encode().indices.to_numpy()
    out["lines"] = np.bincount(line_text, minlength=many)
    out["dup_lines"] = np.bincount(line_text[_repeated(line_numbers, line_text)[1]], minlength=many)
    return out


def _answers(measured: dict[str, np.ndarray], rules: tuple[Rule, ...]) -> np.ndarray:
    """All answers of a text as one number: a digit 0 (none), 1 (good) or 2 (bad) for each rule."""
    code = np.zeros(len(measured["words"]), np.int64)
    for rule in rules:
        whole = measured[rule.of]
        share = measured[rule.measure] / np.maximum(whole, 1)
        code = code * 3 + np.where(whole == 0, 0, np.where(share <= rule.good, 1, np.where(share >= rule.bad, 2, 0)))
    return code


def measures(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of the counts in ``MEASURES`` and ``answers``, the rules' coded votes."""
    @F.arrow_udf(", ".join(f"{name} long" for name in (*MEASURES, "answers")))
    def measure(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            found = _measure(part)
            found["answers"] = _answers(found, rules)
            parts.append([found[name].astype(np.int64) for name in (*MEASURES, "answers")])
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * (len(MEASURES) + 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], names=[*MEASURES, "answers"])

    return measure(text)


def good_probability(counts: dict[int, int], rules: int, turns: int = 200) -> np.ndarray:
    """The probability of a good text for each combination of answers.

    ``counts`` has the number of texts for each combination seen.  Starts from texts being
    bad in proportion to the bad answers among theirs.
    """
    codes = np.arange(3**rules)
    digits = np.array([(codes // 3 ** (rules - 1 - i)) % 3 for i in range(rules)])
    number = np.array([counts.get(int(c), 0) for c in codes], float)
    good = np.where((digits == 2).any(axis=0), 0.3 ** (digits == 2).sum(axis=0), 0.95)
    for _ in range(turns if number.sum() else 0):
        log = []
        for share in (good, 1 - good):
            weight = number * share
            seen = np.array([[weight[row == answer].sum() for answer in range(3)] for row in digits]) + 0.01
            seen /= seen.sum(axis=1, keepdims=True)
            log.append(np.log(weight.sum() + 0.01) + sum(np.log(seen[i][row]) for i, row in enumerate(digits)))
        new = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def rated(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as a struct ``row`` with ``measured`` and ``good``, the probability of quality.

    Null and empty texts have no words, so no rule answers; their probability is that of
    a text nothing is known about.
    """
    seen = docs.select(measures("text", rules)["answers"].alias("answers")).groupBy("answers").count().collect()
    good = good_probability({r["answers"]: r["count"] for r in seen}, len(rules)).tolist()
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), measures("text", rules).alias("measured"))
    return found.withColumn("good", F.element_at(F.lit(good), (F.col("measured.answers") + 1).cast("int")))


def too_poor() -> Column:
    """Texts that are out whatever the votes: under ten words, or over a fifth of them in
    five-word runs that come twice."""
    words = F.col("measured.words")
    return (words < 10) | (100 * F.col("measured.repeat_words") > 20 * words)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are likely good, with the columns of ``docs``."""
    return rated(docs).where(~too_poor() & (F.col("good") >= least)).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for each document of ``documents``."""
    measured = F.col("measured")
    return rated(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "row.doc_id",
        measured["words"].alias("n_words"),
        measured["word_chars"].alias("word_chars"),
        measured["symbols"].alias("n_symbols"),
        measured["dup_lines"].alias("n_dup_lines"),
        measured["repeat_words"].alias("n_repeat_words"),
        too_poor().alias("base_failed"),
        (~too_poor() & (F.col("good") >= 0.5)).alias("kept"),
        "good",
    )
