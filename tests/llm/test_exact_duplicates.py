"""Groups of equal texts, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from churnlens.llm import exact_duplicates
from tests.llm.texts import clashing, frame, made_up, order


def normalised(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_groups_of_equal_texts(spark, share):
    rows = [*made_up(), *[(1000 + i, "a \n copy" if i % 2 else "a copy", "en", "a", 6) for i in range(60)]]
    groups = defaultdict(list)
    for row in rows:
        groups[normalised(row[1])].append(row[0])
    wanted = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = ids.index(keep)
        wanted += [(i, keep, len(ids), n == first, digest) for n, i in enumerate(ids)]
    found = exact_duplicates.duplicate_groups(frame(spark, rows), share)
    found = found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, found), key=order) == sorted(wanted, key=order)

    left = exact_duplicates.drop_duplicates(frame(spark, rows), share).collect()
    assert sorted((normalised(r["text"]), r["doc_id"]) for r in left if r["doc_id"] is not None) == sorted(
        (text, min(i for i in ids if i is not None)) for text, ids in groups.items() if any(i is not None for i in ids))
    assert len(left) == len(groups)


def test_other_columns_and_empty_tables(spark):
    docs = clashing(frame(spark))
    assert exact_duplicates.duplicate_groups(docs).count() == docs.count()
    assert exact_duplicates.drop_duplicates(docs).columns == docs.columns
    assert exact_duplicates.duplicate_groups(docs.limit(0)).count() == 0
    assert exact_duplicates.drop_duplicates(docs.limit(0)).count() == 0
