"""Order MinHash: document fingerprints that notice edits and moved text.

A text is seen as pairs of neighbouring words, each numbered by how often it came before in
the same text.  Hashes deal these into bins; each bin selects its two least, puts them back in
text order, and hashes the two together.  A bin with one pair takes the next larger one from
outside, so short texts show their order too.  Two texts agree on a bin if they share its
selected pairs in the same order, so the share of equal bins falls with each edit, and with
moved passages too, which plain MinHash does not see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.order import numbered

#: There are two to this power bins.
BIN_BITS = 6
SELECTED = 2
#: Low bits of an item for the word it starts at; the others hold a hash.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1
#: Words are what white space separates; a longer one counts as several.
WORD = r"[^\x20\x09-\x0D]{1,16}"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _new(items: Column, x: Column, i: Column, bits: int, back: int = 1) -> Column:
    """Whether sorted item ``i`` differs from the one ``back`` before it above its low ``bits``."""
    return (i < back) | (F.shiftrightunsigned(x.bitwiseXOR(items[F.greatest(i - back, F.lit(0))]), bits) != 0)


def _numbered(items: Column) -> Column:
    """Sorted ``run | place`` items as ``hash of run and number | place``."""
    def item(x: Column, *number: Column) -> Column:
        run = F.shiftright(x, PLACE_BITS)
        return F.xxhash64(run, *number).bitwiseAND(F.lit(~PLACES)).bitwiseOR(x.bitwiseAND(F.lit(PLACES)))

    def later(same: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(same) - 1), lambda i: _new(same, same[i], i, PLACE_BITS))
        ends = _let(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.struct(
            a.alias("start"), F.coalesce(b, F.size(same)).alias("end"))))
        return F.flatten(F.transform(ends, lambda r: F.transform(
            F.slice(same, r["start"] + 1, r["end"] - r["start"]), lambda x, n: item(x, n + 1))))

    def both(first: Column) -> Column:
        again = F.filter(items, lambda x, i: ~_new(items, x, i, PLACE_BITS))
        named = F.transform(first, lambda x: item(x))
        return F.when(F.size(first) == F.size(items), named).otherwise(F.concat(named, _let(again, later)))

    return _let(F.filter(items, lambda x, i: _new(items, x, i, PLACE_BITS)), both)


def signature(text: Column | str) -> Column:
    """The Order MinHash of a text: for each filled bin its number and a 16-bit hash, in one int.

    Null counts as empty; a text without words fills no bin.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    hashes = _let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
    items = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~PLACES)).bitwiseOR(i.bitwiseAND(F.lit(PLACES)))))
    items = F.sort_array(_let(items, _numbered))
    least = _let(items, lambda all: F.filter(all, lambda x, i: _new(all, x, i, 64 - BIN_BITS, SELECTED)))
    return _let(least, _selected)


def _selected(items: Column) -> Column:
    """The hash of each filled bin's items in text order; an item's top bits are its bin.

    What a bin lacks comes from the bins after it, and past the last one from the first.
    """
    def tuple_of(i: Column) -> Column:
        chosen = F.array(*[items[F.pmod(i + k, F.size(items))] for k in range(SELECTED)])
        ordered = F.array_sort(F.transform(chosen, lambda x: F.struct(x.bitwiseAND(F.lit(PLACES)), F.shiftright(x, PLACE_BITS).alias("rank"))))
        return F.xxhash64(F.transform(ordered, lambda x: x["rank"])).bitwiseAND(F.lit(0xFFFF))

    places = F.filter(F.transform(items, lambda x, i: F.when(_new(items, x, i, 64 - BIN_BITS), i)), lambda i: i.isNotNull())
    return F.transform(places, lambda i: F.shiftleft(F.shiftrightunsigned(items[i], 64 - BIN_BITS), 16).bitwiseOR(tuple_of(i)).cast("int"))


def written(signature: Column) -> Column:
    """A signature as text, six hexadecimal digits for each bin."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bins of two signatures, from 0 to 1; two empty ones are alike."""
    bins = F.greatest(F.size(one), F.size(other))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / bins)


def edited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each document's fingerprint moves if its last quarter is replaced.

    The replacement is the beginning of the next document by ``doc_id``, as much as was
    taken away or all there is; the last document is followed by the first.  The next
    document's own fingerprint is compared too.  Rows with the same id follow each other by
    a hash of the text, and a row that repeats both is followed by what comes after them.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("tie", F.xxhash64("text"))
    key = F.struct("doc_id", "tie")
    ids = numbered(docs.select(key.alias("key"), F.length("text").alias("n_chars")).distinct(), "key")
    after = ids.select((F.col("number") - 1).alias("number"), F.col("key").alias("next"))
    last = ids.agg(F.max("number").alias("number"))
    after = after.join(F.broadcast(last.withColumnRenamed("number", "last"))).withColumn(
        "number", F.when(F.col("number") < 0, F.col("last")).otherwise(F.col("number"))).drop("last")
    order = ids.join(after, "number").select("key", "next", F.floor(F.col("n_chars") / 4).alias("cut"))

    keyed = docs.select(key.alias("key"), "text")
    heads = order.select("key", F.col("next"), "cut").join(keyed.withColumnRenamed("key", "next"), "next")
    heads = heads.select("key", "next", "cut", F.expr("substring(text, 1, cast(cut as int))").alias("head"))
    heads = heads.dropDuplicates(["key"])
    length = F.length("text")
    both = keyed.join(heads, "key").select(
        "key", "next", length.alias("n_chars"), signature("text").alias("own"),
        F.concat(F.expr("left(text, length(text) - cast(cut as int))"), "head").alias("edited"),
    )
    both = both.select("key", "next", "n_chars", "own", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       signature("edited").alias("edited")).checkpoint()
    other = both.select(F.col("key").alias("next"), F.col("own").alias("following")).dropDuplicates(["next"])
    return both.join(other, "next").select(
        "key.doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        written(F.col("own")).alias("fingerprint"), written(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
