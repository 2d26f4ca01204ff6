"""Secrets in texts: known forms, and strings too random to be words.

Known forms (assigned passwords and tokens, access keys, long hexadecimal strings) are
found by pattern.  Beyond them, candidate strings of each character class are read through
a sliding window.  Character counts follow the window one step at a time, and with them the
window's Shannon entropy; a string that gets as random as its class allows is reported,
unless it matches an allow-list of strings that look random but are no secret.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Form(NamedTuple):
    """A known form: spans of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


class Class(NamedTuple):
    """Strings of one character class, and how random they must be.

    The first of ``limits`` whose pattern a string matches tells from how many bits of
    entropy per character on it is reported.
    """

    kind: str
    pattern: str
    limits: tuple[tuple[str, float], ...]


FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}", 0, 0),
    Form("hex", r"[0-9a-f]{32,}", 0, 0),
)
WINDOW = 20
START = 500
#: Of random keys of 24 characters, nine in ten or more reach their limit: a window of 20
#: has 3.4 bits or so if drawn from hexadecimal digits, 3.8 from lower-case letters, and
#: 4.1 from all letters and digits.
CLASSES = (
    Class("random_hex", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])", ((r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", 3.0),)),
    Class("random_text", r"[A-Za-z0-9+/_=-]{20,}", (
        (r"^[0-9+/_=-]+$", math.inf),
        (r"^[a-z]+$|^[A-Z]+$", 3.4),
        (r"^[a-z0-9]+$|^[A-Z0-9]+$", 3.6),
        (r"^[A-Za-z]+$", 3.7),
        (r"", 3.8),
    )),
)
#: Letter pairs that make up half of most English, German, French and Spanish words, and an
#: eighth of random letters.  A string without digits counts as words if a quarter of its
#: letters or more begin one.
COMMON_PAIRS = (
    "ac ad ai al am an ar as at au be ce ch ci co da de do ea ed ei el en er es et ge ha he hi ic ie il in io is it la "
    "le li ll lo ma me nd ne ng ns nt om on or os ou pe qu ra re ri ro sc se si ss st ta te th ti to ue um un ur us ve"
).split()
#: Not secrets: identifiers in groups, file paths and addresses, words joined by marks, one repeated character.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?([a-z0-9_-]{1,15}/)+[a-z0-9_-]*$",
    r"^[A-Za-z]+([_=-][A-Za-z]+)+$",
    r"(?i:example|sample|placeholder|changeme)",
    r"^(?<one>.)\k<one>+$",
)
_SPAN = "struct<start: bigint, end: bigint, kind: int, hit: string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` from left to right, with their places in code points.

    Places come from the lengths of the matches and of the text between them.
    """
    none = F.array().cast(f"array<{_SPAN}>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    pairs = F.zip_with(hits, values, lambda h, v: F.struct(h.alias("hit"), F.length(v).alias("value")))
    steps = F.zip_with(pairs, F.split(text, pattern, -1), lambda p, gap: F.struct(
        F.length(gap).cast("long").alias("gap"), p["hit"].alias("hit"), p["value"].alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["hit"].alias("hit")).cast(_SPAN)
        found = F.when(x["value"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda s: s["found"])).otherwise(none)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters.

    The sum of n log n over the counts n of a window's characters changes by two terms a
    step, one for the character that enters and one for the one that leaves.
    """
    weight = F.lit([0.0] + [n * math.log2(n) for n in range(1, window + 2)])
    none = F.lit("")
    start = F.struct(none.alias("seen"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def many(character: Column, within: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, character, none))

    def step(state: Column, enters: Column) -> Column:
        def entered(leaves: Column, kept: Column, total: Column) -> Column:
            gone, new = many(leaves, kept), many(enters, kept)
            total = total - F.when(leaves == none, 0.0).otherwise(weight[gone + 1] - weight[gone]) + weight[new + 1] - weight[new]
            return F.struct(F.concat(kept, enters).alias("seen"), total.alias("sum"))

        full = F.length(state["seen"]) == window
        parts = F.struct(F.when(full, F.left(state["seen"], F.lit(1))).otherwise(none).alias("leaves"),
                         F.when(full, F.substring(state["seen"], 2, window)).otherwise(state["seen"]).alias("kept"))
        now = _let(parts, lambda x: entered(x["leaves"], x["kept"], state["sum"]))
        return _let(now, lambda x: F.struct(x["seen"].alias("seen"), x["sum"].alias("sum"), F.when(
            F.length(x["seen"]) == window, F.least(state["least"], x["sum"])).otherwise(state["least"]).alias("least")))

    least = F.aggregate(F.split(string, ""), start, step, lambda s: s["least"])
    return F.greatest(F.lit(math.log2(window)) - least / window, F.lit(0.0))


def _random_enough(string: Column, limits: tuple[tuple[str, float], ...], window: int) -> Column:
    """Whether a string reaches its limit and is not made of words."""
    bits = F.lit(math.inf)
    for pattern, limit in reversed(limits):
        bits = F.when(string.rlike(pattern), limit).otherwise(bits)
    pairs = F.regexp_count(string, F.lit(f"(?i)(?={'|'.join(COMMON_PAIRS)})"))
    likely = string.rlike("[0-9]") | (pairs * 4 < F.length(string))
    # A long random string shows at its start; only others need reading to their end.
    early = highest_entropy(F.left(string, F.lit(START)), window) >= bits
    late = (F.length(string) > START) & (highest_entropy(string, window) >= bits)
    return F.when(~likely | (bits == math.inf), False).when(early, True).otherwise(late)


def _joined(more: Callable[[Column], Column], spans: Column) -> Column:
    return F.concat(spans, more(spans))


def secret_spans(text: Column | str, forms: tuple[Form, ...] = FORMS, classes: tuple[Class, ...] = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW) -> Column:
    """An array of ``(start, kind, end, hit)`` for each text, sorted by start and kind.

    Places count code points and ``end`` is the first one after the span.  ``kind`` is a
    number: first ``forms``, then ``classes``.  Known forms are always reported; a random
    string only where no known form overlaps it.  Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*[_spans(text, i, f.pattern, f.group, f.least) for i, f in enumerate(forms)])

    def random(known: Column, kind: int, looked: Class) -> Column:
        def secret(x: Column) -> Column:
            likely = ~x["hit"].rlike("|".join(f"(?:{pattern})" for pattern in allowed))
            likely &= ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
            return F.when(likely, _random_enough(x["hit"], looked.limits, window)).otherwise(False)

        return F.filter(_spans(text, kind, looked.pattern), secret)

    def with_random(known: Column) -> Column:
        for i, looked in enumerate(classes):
            known = _let(known, partial(_joined, partial(random, kind=len(forms) + i, looked=looked)))
        return known

    order = F.transform(with_random(known), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), x["hit"].alias("hit")))
    return F.sort_array(order)


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the texts of ``documents`` hold secrets."""
    kinds = [x.kind for x in (*FORMS, *CLASSES)]
    names = F.lit(kinds)
    found = F.col("found")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", secret_spans("text").alias("found"))
    return docs.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter(found, lambda x: x["kind"] < len(FORMS))).cast("binary"), 256).alias("base_sha256"),
        written(found).alias("spans"),
    )
