"""Document operators against brute-force versions on small made-up rows,
odd ones included: null and empty texts, repeated rows, ties, very long texts,
extra columns whose names the operators use inside, and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from neighbourly.llm import decontamination, exact_dedup, near_dedup, packing, quality, repeated_passages, sharding
from neighbourly.llm.suffixes import suffix_array
from neighbourly.llm.tokens import BytePairWords, default_vocabulary_file

SCHEMA = "doc_id long, text string, source string, n int, id string, component string, lines int, value int"


def _vocabulary(seed, size=900):
    letters = random.Random(seed)
    return ["".join(letters.choices("abcdefghijklmnoprstuvwz", k=letters.randint(2, 9))) for _ in range(size)]


def _texts():
    """Made-up texts by doc_id."""
    rng, words = random.Random(7), _vocabulary(3)
    make = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = make(200), make(60)
    changed = base.split()
    changed[50] = "zzz"
    return {
        0: base, 1: " ".join(changed), 2: base.replace(" ", "\n", 3), 3: None, 4: "", 5: "  \t\n", 6: "two words", 7: "two words",
        8: make(80) + "\n" + passage, 9: passage + "\n" + make(90), 10: make(30) + " " + passage + " " + make(30),
        11: "Two Words", 12: "é \0 ß x  y " + make(20), 13: make(12_000), 14: "a" * 5_000, 15: "A line with five words.\nA line, with five words!", 16: make(40).upper(),
    }


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "x", "y", 2, 3) for i, t in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_loses_no_token(documents, nothing):
    pieces = packing.pack(documents, default_vocabulary_file(), sequence_tokens=128, window_tokens=1024).collect()
    words = BytePairWords(default_vocabulary_file())
    got = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 2 == len(got[p.doc_id]) and p.length * 2 == len(p.ids)
        got[p.doc_id] += p.ids
    assert got == {i: np.array([*words.ids(t or ""), 1], "<u2").tobytes() for i, t in _texts().items()}
    ends = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert sorted(ends) == list(range(len(ends))) and all(ends[i] == 128 for i in range(len(ends) - 1))
    assert packing.pack(nothing, default_vocabulary_file()).count() == 0


def test_added_tokens_have_their_own_ids():
    from tokenizers import Tokenizer

    words = BytePairWords(default_vocabulary_file())
    whole = Tokenizer.from_file(default_vocabulary_file().replace(".tiktoken", ".json"))
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n b c", "<|endoftext> x", ""):
        assert np.frombuffer(words.encode(text), "<u2").tolist() == whole.encode(text).ids


def test_windows_hold_the_target_mixture(spark):
    rows = [(i, " ".join(["word"] * 40), "ab"[i % 2]) for i in range(400)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), default_vocabulary_file(), sequence_tokens=100, window_tokens=1000, targets={"a": 0.75, "b": 0.25}).collect()
    early = [p for p in pieces if p.sequence_id < 80]
    share = sum(p.length for p in early if p.doc_id % 2 == 0) / sum(p.length for p in early)
    assert abs(share - 0.75) < 0.02


def test_exact_duplicates(documents, nothing):
    key = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in _texts().items()}
    groups = defaultdict(list)
    for i, t in _texts().items():
        groups[key[i]].append((-len(t or ""), i))
    late = documents.where("doc_id % 2 = 1")
    got = {r.doc_id: r[1:] for r in exact_dedup.deduplicate(documents.where("doc_id % 2 = 0"), late).collect()}
    assert got == {i: (min(groups[k])[1], len(groups[k]), min(groups[k])[1] == i, hashlib.sha256(k.encode()).hexdigest()) for i, k in key.items()}
    assert exact_dedup.deduplicate(nothing, late).count() == late.count()
    assert exact_dedup.deduplicate(nothing, nothing).count() == 0


def test_perfect_hash_gives_every_digest_its_own_slot():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    for n in (1, 2, 7, 5000):
        slots = exact_dedup.slots_of(words[:n], exact_dedup.perfect_hash(words[:n]), n)
        assert sorted(slots.tolist()) == list(range(n))


def _near(texts, width, threshold):
    sets = {}
    for i, t in texts.items():
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    alike = lambda a, b: sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    links = [(a, b) for a in texts for b in texts if alike(a, b)]
    root = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_near_duplicates(documents, nothing):
    got = {r.doc_id: r[1:] for r in near_dedup.near_duplicates(documents, 3, 0.85).collect()}
    assert got == _near(_texts(), 3, 0.85)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_light_edits_of_one_text_link_as_in_brute_force(spark, monkeypatch):
    """Most pairs lie just above or below the threshold; small blocks make
    members meet across tasks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 32)
    rng, words = random.Random(5), _vocabulary(9)
    base, texts = rng.choices(words, k=120), {}
    for i in range(90):
        text = list(base if i % 3 else texts[i - 2].split() if i > 2 else base)
        for at in rng.sample(range(120), rng.randint(2, 5)):
            text[at] = f"w{rng.randrange(10**6)}"
        texts[i] = " ".join(text)
    got = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 0.85)
    assert {r.doc_id: r[1:] for r in got.collect()} == _near(texts, 3, 0.85)


def test_links_exactly_at_the_threshold_are_found(spark):
    """Each second text is the first four fifths of the one before it; sets
    are little larger than a sketch."""
    rng, texts = random.Random(15), {}
    for i in range(0, 800, 2):
        n = 5 * rng.randint(12, 22)
        words = [f"w{rng.randrange(10**9)}" for _ in range(n + 2)]
        texts[i], texts[i + 1] = " ".join(words), " ".join(words[: n * 4 // 5 + 2])
    found = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 0.8).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_large_group_of_near_copies_stays_together(spark):
    rng, words = random.Random(5), _vocabulary(8)
    base, rows = rng.choices(words, k=150), []
    for i in range(120):
        copy = list(base)
        copy[rng.randrange(150)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.85)
    assert {r.component_id for r in found.collect()} == {0}


def test_shards(documents, nothing):
    rows = sharding.assign_shards(documents).collect()
    texts = _texts()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert sharding.assign_shards(nothing).count() == 0


def test_growth_and_weights_move_rows_only_where_they_changed(spark):
    documents = spark.range(20_000).selectExpr("id as doc_id", "'x' as text")
    rows = sharding.assign_shards(documents).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r.grown_shard in (r["shard"], 40)
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) and 380 < len(s) < 620 for s in slots.values())
    before = {r.doc_id: r["shard"] for r in rows}
    for r in sharding.assign_shards(documents, weights={7: 2.0}).collect():
        if r["shard"] != before[r.doc_id]:  # the changed shard's region takes part in every move
            assert r["shard"] // 10 == 0


def test_repeated_passages(documents, nothing):
    seen, expected = set(), {}
    for i, text in sorted(_texts().items()):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: r[1:] for r in repeated_passages.repeated_passages(documents).collect()} == expected
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_suffix_array_is_sorted():
    rng = random.Random(2)
    for alphabet in (b"ab", b"\0ab", b"a", b"abcdef\xff"):
        for size in (0, 1, 2, 30, 60):
            data = bytes(rng.choices(alphabet, k=size))
            assert suffix_array(np.frombuffer(data, np.uint8), 64).tolist() == sorted(range(size), key=lambda i: data[i:])


def test_benchmark_passages_with_changed_words(spark, documents, nothing):
    words = _vocabulary(21)
    item = words[:30]
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(words[100:150] + item + words[200:220])), (2, " ".join(changed)), (3, " ".join(item[:9] + words[300:330])), (4, None), (1, " ".join(item))]
    leaked = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item).upper()), (6, "too few words"), (7, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(leaked, benchmark).collect()) == [(1, 5), (2, 5)]
    assert decontamination.contaminated(documents, benchmark).count() == 0
    assert decontamination.contaminated(nothing, benchmark).count() == 0


def test_only_texts_with_a_hit_meet_the_benchmark(documents):
    benchmark = documents.sparkSession.createDataFrame([(5, " ".join(_vocabulary(21)[:30]))], "item_id long, text string")
    plan = decontamination.contaminated(documents, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan


def _edits(x, y):
    """Levenshtein distance."""
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_quality_on_held_out_labels(spark, data_root, nothing):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [r for r in quality.quality_scores(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and sum(r.predicted == labels[r.doc_id] for r in judged) / len(judged) >= 0.97
    assert quality.fit(quality.described(nothing, "n").selectExpr("x", "n as label")) == 0.5
