"""Each document job against a plain version of what it should return."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from churnlens.llm import fingerprints, licences, lines, mixing, near_duplicates, packing, quality, repeats, secrets, sharding
from tests.llm.texts import made_up, order, table, words

JOBS = (
    fingerprints.edited_documents, licences.document_licences, lines.repeated_lines, mixing.source_mix, near_duplicates.near_duplicates,
    packing.packed_sequences, quality.document_quality, repeats.repeated_passages, secrets.secrets, sharding.sharded_documents,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return table(spark, tmp_path_factory.mktemp("texts"))


def same(found, wanted) -> None:
    assert sorted((tuple(r) for r in found), key=order) == sorted(wanted, key=order)


@pytest.mark.parametrize("job", JOBS)
def test_empty_table(spark, tmp_path, job):
    assert job(spark, table(spark, tmp_path, [])).count() == 0


def test_quality_measures(spark, folder):
    wanted = []
    for doc_id, text, *_ in made_up():
        found, seen, late = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                late += line in seen
                seen.add(line)
        runs = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        inside = {j for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
        n = len(found)
        wanted.append((doc_id, n, sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), late, len(inside), n < 10 or 100 * len(inside) > 20 * n))
    rows = quality.document_quality(spark, folder).collect()
    same([tuple(r)[:7] for r in rows], wanted)
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_votes_agree_with_held_back_labels():
    # Four rules are right 17 times in 20, a fifth only answers at random.
    rng, counts, truth = random.Random(1), Counter(), Counter()
    for _ in range(20_000):
        good = rng.random() < 0.8
        votes = [(1 if good else 2) if rng.random() < 0.85 else (2 if good else 1) for _ in range(4)] + [rng.randrange(3)]
        code = sum(v * 3**i for i, v in enumerate(reversed(votes)))
        counts[code] += 1
        truth[code] += good
    found = quality.good_probability(counts, 5)
    right = sum(truth[c] if found[c] >= 0.5 else n - truth[c] for c, n in counts.items())
    assert right / 20_000 > 0.9


def test_repeated_passages(spark, folder):
    docs = [(r[0], words(r[1])) for r in made_up()]
    starts = Counter(tuple(w[i : i + 35]) for _, w in docs for i in range(len(w) - 34))
    wanted = []
    for doc_id, w in docs:
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        wanted.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    same([tuple(r)[:4] for r in repeats.repeated_passages(spark, folder).collect()], wanted)


def test_near_duplicates(spark, folder):
    prints = []
    for doc_id, text, *_ in made_up():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints.append((doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a in group for b in group if (a ^ b).bit_count() <= 2):
            break
    low = {}
    for doc_id, p in prints:
        if doc_id is not None:
            low[group[p]] = min(doc_id, low.get(group[p], doc_id))
    same(near_duplicates.near_duplicates(spark, folder).collect(), [(d, f"{p:016x}", low.get(group[p])) for d, p in prints])


def test_packed_sequences(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    reader = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = []
    for doc_id, text, *_ in made_up():
        ids = [*reader.encode(text or "", add_special_tokens=False).ids, 0]
        edges = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        wanted += [(doc_id, i, a, b - a, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a:b]))) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    rows = packing.packed_sequences(spark, folder).collect()
    same([tuple(r)[:5] for r in rows], wanted)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048
    assert len(filled) <= -(-sum(filled.values()) // 2048) + 1


def test_sharded_documents(spark, folder):
    rows = sharding.sharded_documents(spark, folder, shards=4).collect()
    same([(r["doc_id"], r["size"], r["text_crc32"]) for r in rows],
         [(d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, *_ in made_up()])
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_cuts_are_close_to_equal_shares(spark):
    from pyspark.sql import functions as F

    sized = spark.range(20_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 50 + 1).alias("size"))
    cuts = sharding.splitters(sized, 8)
    rows = [(r["key"], r["size"]) for r in sized.collect()]
    total = sum(s for _, s in rows)
    for i, cut in enumerate(cuts, 1):
        assert abs(sum(s for k, s in rows if k < cut) - total * i / 8) <= 0.001 * total / 8 + 50


def test_edited_documents(spark, folder):
    docs = sorted({(r[0], r[1] or "") for r in made_up() if r[0]})
    found = {r["doc_id"]: r for r in fingerprints.edited_documents(spark, folder).collect() if r["doc_id"]}
    for (doc_id, text), (_, after) in zip(docs, docs[1:]):
        cut = len(text) // 4
        assert found[doc_id]["edited_sha256"] == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert 0 <= found[doc_id]["near_edited"] <= 1
        assert found[doc_id]["n_chars"] == len(text)
    by_text = {}
    for doc_id, text in docs:
        assert by_text.setdefault(text, found[doc_id]["fingerprint"]) == found[doc_id]["fingerprint"]
    long = [found[d] for d, t in docs if len(set(words(t))) > 80]
    assert sum(r["near_edited"] for r in long) > 3 * sum(r["near_next"] for r in long if r["near_next"] < 1)


def test_the_last_document_is_followed_by_the_first(spark, tmp_path):
    texts = ["one two three four", "one two three four", "five six seven eight nine", None]
    found = sorted(fingerprints.edited_documents(spark, table(spark, tmp_path, [(i, t, "en", "a", 0) for i, t in enumerate(texts)])).collect())
    edited = ["one two three one ", "one two three five", "five six seven eigh", ""]
    assert [(r["n_chars"], r["edited_sha256"]) for r in found] == [(len(t or ""), hashlib.sha256(e.encode()).hexdigest()) for t, e in zip(texts, edited)]
    assert [r["near_next"] for r in found] == [1, 0, 0, 0]
    assert found[3]["near_edited"] == 1


def test_moved_halves_show_in_short_texts(spark):
    texts = [[f"w{n}x{i}" for i in range(30)] for n in range(200)]
    rows = [(" ".join(t), " ".join(t[15:] + t[:15]), " ".join(t[:-1])) for t in texts]
    own, moved, cut = (fingerprints.signature(c) for c in ("text", "moved", "cut"))
    found = spark.createDataFrame(rows, "text string, moved string, cut string").select(
        fingerprints.likeness(own, moved).alias("moved"), fingerprints.likeness(own, cut).alias("cut")).toPandas().mean()
    assert 0.3 < found["moved"] < 0.6 and found["cut"] > 0.75


def test_document_licences(spark, tmp_path):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng = random.Random(9)
    pieces = [*phrases, "GNU", "General Public", "license", "Apache", "cc", "BY", "by", "mit", "é", "license2", "the"]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", " ", "-", ".\n", "  ", "", "_"]) for _ in range(rng.randrange(40))) for _ in range(150)]
    wanted = []
    for doc_id, text in enumerate([*texts, None]):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        wanted.append((doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    rows = licences.document_licences(spark, table(spark, tmp_path, [(i, t, "en", "a", 0) for i, t in enumerate([*texts, None])])).collect()
    same([tuple(r)[:6] for r in rows], wanted)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in rows)


def test_secrets(spark, tmp_path):
    # Credentials made up for the test, whole, broken and run together.
    kinds = {
        "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
        "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32),
    }
    rng = random.Random(10)
    pieces = ["password", "Token", "API_KEY", "apikey", "secret", "=", ":", " = ", '"', "'", " ", "\n", "hunter2hunter2", "abc", "AKIA",
              "AKIAABCDEFGH1234", "0123456789abcdef" * 2, "0123456789abcdef", "é", "𝒳", "ſecret=abcdefgh"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(300)] + [None]
    wanted = []
    for doc_id, text in enumerate(texts):
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (form, least)) in enumerate(kinds.items())
                 for m in re.finditer(form, text or "") if len(m[1]) >= least]
        counts = Counter(n for _, n, _ in spans)
        joined = ",".join(x for *_, x in sorted(spans))
        wanted.append((doc_id, counts[0], counts[1], counts[2], hashlib.sha256(joined.encode()).hexdigest()))
    rows = secrets.secrets(spark, table(spark, tmp_path, [(i, t, "en", "a", 0) for i, t in enumerate(texts)])).collect()
    same([tuple(r)[:5] for r in rows], wanted)


def test_source_mix(spark, folder):
    rows = mixing.source_mix(spark, folder).collect()
    sizes: Counter = Counter()
    for _, text, _, source, _ in made_up():
        sizes[source] += len(words(text))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = dict(zip((sizes[s] for s in names), mixing.targets([sizes[s] for s in names])))
    taken: Counter = Counter()
    for r in rows:
        assert r["taken"] <= 2 * r["size"] and r["target"] == pytest.approx(wanted[r["source_size"]])
        taken[r["source_size"]] += r["taken"]
    assert all(abs(taken[size] - target) <= 1 for size, target in wanted.items())
    assert sum(wanted.values()) == pytest.approx(1.5 * sum(sizes.values()))
    same(mixing.source_mix(spark, folder).collect(), [tuple(r) for r in rows])
