"""Licences named or quoted in texts, by a positional index of their rarest words.

Every licence template lists its rarest words, judged by how many documents of the corpus
hold them, with their places in the template.  A text is looked up by those words alone: each
hit says where the template would have to start, and only starts that all of them agree on
are looked at.  There, the template's key phrase must stand word for word, and enough of its
other words in their places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import ALPHANUMERIC, Words, slices


class Template(NamedTuple):
    """Licence wording in lower case; ``key`` is the part that must stand unchanged."""

    label: str
    words: str
    key: str = ""


#: The name of a licence.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: Other names, and the sentences by which licences are granted.
NOTICES = (
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by"
             " the free software foundation", "under the terms of the gnu general public license"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
             "except in compliance with the license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
             " documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
             " the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
             " granted", "for any purpose with or without fee"),
)
#: Words by which a template is looked up.
RAREST = 3
#: Share of a template's words that must be in their places.
LEAST = 0.7


def _read(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, lower=True)


class _Vocabulary:
    """Numbers for the words of all templates; -1 for any other word."""

    def __init__(self, templates: tuple[Template, ...]):
        self.words = sorted({w for t in templates for w in t.words.split()})
        hashes = _read(pa.array([" ".join(self.words)])).hashes()
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def numbers(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)


def word_rarity(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of each word of the templates."""
    vocabulary = _Vocabulary(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(len(vocabulary.words), np.int64), 0
        for batch in batches:
            for part in slices(batch.column(0)):
                words = _read(part)
                numbers = vocabulary.numbers(words)
                known = numbers >= 0
                pairs = np.unique(words.text_of()[known] * len(held) + numbers[known])
                held += np.bincount(pairs % len(held), minlength=len(held))
                texts += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(held)), pa.int32()), pa.array([texts, *held.tolist()], pa.int64())], ["word", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word int, n long")
    found = {r["word"]: r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((found.get(-1, 0) + 1) / (found.get(i, 0) + 1)) for i, w in enumerate(vocabulary.words)}


def licence_matches(text: Column | str, rarity: dict[str, float], templates: tuple[Template, ...], rarest: int = RAREST, least: float = LEAST) -> Column:
    """``n_words`` of a text and its ``matches``: ``(template, start, end, share)``.

    Letters A-Z are lower-cased; words are letters and digits, and every character beyond
    ASCII counts as a letter.  ``start`` and ``end`` number words from 0, ``template`` is an
    index into ``templates`` and ``share`` the part of its words found in their places.  A
    name (a template without a key) must stand whole.  Null counts as empty.
    """
    vocabulary = _Vocabulary(templates)
    number = {w: i for i, w in enumerate(vocabulary.words)}
    index = []
    for template in templates:
        words = template.words.split()
        key = (template.key or template.words).split()
        begin = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        # Looked up by words of the key, so that no text with the key is missed.
        places = sorted(range(begin, begin + len(key)), key=lambda i: (-rarity[words[i]], i))[:rarest]
        index.append((np.array([number[w] for w in words]), places, begin, begin + len(key)))
    rare = np.zeros(len(number) + 1, bool)
    for numbers, places, _, _ in index:
        rare[numbers[places]] = True

    def find(texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        words = _read(texts)
        numbers = vocabulary.numbers(words)
        hits = np.flatnonzero(rare[numbers])
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for which, (wanted, places, key, key_end) in enumerate(index):
            start = reduce(np.intersect1d, [hits[numbers[hits] == wanted[place]] - place for place in places])
            if not len(start):
                continue
            text = np.searchsorted(words.first, start + key, side="right") - 1
            text = np.clip(text, 0, len(texts) - 1)
            at = start[:, None] + np.arange(len(wanted))
            within = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
            same = within & (numbers[np.clip(at, 0, len(numbers) - 1)] == wanted)
            share = same.mean(axis=1)
            for i in np.flatnonzero(same[:, key:key_end].all(axis=1) & (share >= least)).tolist():
                inside = np.flatnonzero(within[i])
                begin = int(start[i] - words.first[text[i]])
                found[text[i]].append({"template": which, "start": begin + int(inside[0]), "end": begin + int(inside[-1]) + 1, "share": float(share[i])})
        return words.counts(), found

    match = pa.struct([("template", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])

    @F.arrow_udf("n_words long, matches array<struct<template: int, start: long, end: long, share: double>>")
    def matches(texts: pa.Array) -> pa.Array:
        counts, found = [np.zeros(0, np.int64)], []
        for part in slices(texts):
            n, more = find(part)
            counts.append(n)
            found += more
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(found, pa.list_(match))], names=["n_words", "matches"])

    return matches(text)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document of ``documents`` names or quotes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    templates = NAMES + NOTICES
    names = F.lit([t.label for t in templates])
    found = docs.select("doc_id", licence_matches("text", word_rarity(docs, templates), templates).alias("found"))
    matches = F.col("found.matches")
    base = F.filter(matches, lambda m: m["template"] < len(NAMES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: names[m["template"]]))), ",")

    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(matches).alias("labels"),
        F.coalesce(F.array_max(F.transform(matches, lambda m: m["share"])), F.lit(0.0)).alias("score"),
        matches.alias("matches"),
    )
