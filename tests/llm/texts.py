"""Documents made up for the tests, with the odd rows that crawled tables have."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return SPACED.findall(text or "")


def made_up() -> list[tuple]:
    """Random words, copies, near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghiklmnorstuéß") for _ in range(rng.randrange(2, 9))) for _ in range(300)]

    def text(many: int) -> str:
        out = [rng.choice(vocabulary) for _ in range(many)]
        return "".join(w + rng.choice([" ", " ", " ", " ", "  ", ".\n", "\t"]) for w in out)

    shared = text(60)
    texts = [text(rng.randrange(1, 200)) for _ in range(60)]
    texts += [texts[3]] * 5 + [texts[4] + " end", "Start " + texts[4]]
    texts += [text(20) + shared + text(10) for _ in range(4)]
    texts += [None, None, "", "", " \n ", "one", "one two", text(9000), "ha " * 3000, "x" * 50_000, "a\n\n\na\n", "日本語 テキスト 𝒳"]
    rows = [(i * 3, t, "en", rng.choice(["a", "b", "B", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, texts[5], None, None, None), (None, "lost " + texts[6], "en", "a", 5), (0, "same id", "en", "a", 7)]


def frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(made_up() if rows is None else rows, SCHEMA).repartition(3)


def clashing(docs: DataFrame) -> DataFrame:
    """``docs`` with columns named like those the operators make."""
    names = ["slice", "id", "tie", "row", "kept", "size", "shard", "measured", "good", "print", "component_id", "number", "parts", "a.b"]
    return docs.withColumns({n: F.lit(n) for n in names})


def table(spark: SparkSession, folder, rows: list[tuple] | None = None) -> str:
    """A folder with these documents as its table."""
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def order(row) -> tuple:
    return tuple((v is not None, v if v is not None else 0) for v in row)
