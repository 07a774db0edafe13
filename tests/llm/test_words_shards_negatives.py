"""Spelling variants, equal shards and hard negatives against brute force on small made-up rows."""

from __future__ import annotations

import collections
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm import hard_negatives, hash_ring, spelling


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(texts: list[str | None], min_length: int, min_count: int, ratio: float) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = collections.Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcÀ", k=draw.randint(1, 5))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, weights=range(1, 151), k=60)) for _ in range(40)]
    # a chain in which every form is itself a variant of a more frequent word
    texts += [" ".join(["zzzzz"] * 64 + ["zzzz"] * 16 + ["zzz"] * 4 + ["zz"]), None, "", " \t1234 -- $$$", "×÷ Ünlü ÜNLÜ one-two don't", "aab" * 100_000,
              *("".join(draw.choices("ab", k=n)) for n in (63, 64, 65, 66)), *(w[:i] + c + w[i + d:] for w in ["abbac" * 13, "abbac" * 13 + "b"]
                                                                              for i in (0, 1, 30, 64) for c, d in (("", 0), ("", 1), ("x", 1), ("b", 0)))]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] * 2, "doc_id long, text string, word string").repartition(7)
    for options in ((2, 1, 2), (1, 3, 1.5)):
        got = spelling.spelling_variants(docs, "text", *options).collect()
        assert {tuple(r) for r in got} == expected_variants(texts * 2, *options)
        assert len({r.word for r in got}) == len(got)
    assert next(r.root for r in got if r.word == "zzz") == "zzzzz"


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, ratio=1)


@pytest.fixture(scope="module")
def mail(spark):
    rows = [(i, f"text {i % 50}" * (i % 9), i) for i in range(1999)]
    rows += [(5000, None, 1), (5001, "É", 1), (5001, "É", 1), (5001, "other", 1), (None, "nobody", 1), (None, None, 1), (6000, "y" * 300_000, 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(6)


@pytest.mark.parametrize("shards", [1, 8, 11])
def test_shards_are_equal_and_their_slots_gapless(mail, shards):
    rows, docs = mail
    placed = hash_ring.assign_shards(docs, shards).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in placed), key=repr) == sorted(
        ((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows), key=repr)


def test_few_documents_move_to_a_further_shard(mail):
    docs = mail[1].where("doc_id < 5000")
    for slack, most in ((0.0, 0.35), (0.3, 0.2)):
        before, after = ({r.doc_id: r.shard for r in hash_ring.assign_shards(docs, n, slack=slack).collect()} for n in (8, 9))
        assert sum(before[i] != after[i] for i in before) <= most * len(before)
        assert max(collections.Counter(after.values()).values()) <= (1 + slack) * len(after) / 9 + 1


def test_placing_does_not_depend_on_partitions_and_takes_no_rows(mail):
    docs = mail[1]
    assert sorted(map(tuple, hash_ring.assign_shards(docs).collect()), key=repr) == sorted(
        map(tuple, hash_ring.assign_shards(docs.repartition(2)).collect()), key=repr)
    assert hash_ring.assign_shards(docs.where("false")).count() == 0
    assert "Python" not in hash_ring.assign_shards(docs)._jdf.queryExecution().toString()


def test_products_are_exact():
    draw = np.random.default_rng(1)
    for size, length in ((5, 1), (300, 64), (1 << 20, 64), (40_000, 3000), (3, 0)):
        a, b = (draw.integers(-size, size + 1, (n, length)) for n in (7, 9))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK", 60)  # several blocks of anchors and rows
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(4, 6))
    rows = [(int(i), int(k), [float(x) for x in np.round(centres[k] + draw.normal(size=6) / 2, 1)]) for i, k in enumerate(draw.integers(0, 4, 400))]
    odd = [(1000, None, [1.0] * 6), (1003, 1, None), (1006, 1, [1.0, None] * 3), (1009, 2, [float("nan")] * 6), (1012, 2, [float("inf")] * 6), (1015, 3, [1e30] * 6),
           (None, 1, [1.0] * 6), (1200, 1, []), (1203, 1, [2.0, 2.0]), (1206, 2, [1.0, 1.0]), (1209, 9, [1.0] * 6), (3, 0, [9.0] * 6), rows[3], rows[6], rows[6]]
    frame = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, label int, embedding array<double>, anchor int").repartition(5)
    known = {}
    for i, label, v in rows + odd:
        if None not in (i, label, v) and all(x is not None and abs(x) < 1e6 for x in v):
            known[i] = min(known.get(i, (str(label), (np.inf,))), (str(label), tuple(np.floor(256 * np.array(v)).astype(int).tolist())))
    expected = set()
    for a in (i for i in known if i % 3 == 0):
        label, own = known[a]
        scored = sorted((-int(np.dot(own, v)), i, k == label) for i, (k, v) in known.items() if i != a and len(v) == len(own))
        for p_score, p, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score][:10]
            expected |= {(a, p, rank, n, -p_score, -n_score) for rank, (n_score, n, _) in enumerate(fitting, 1)}
    got = [tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 3 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(got) > 500
    assert hard_negatives.hard_negatives(frame.where("false"), F.col("vec_id") % 3 == 0).count() == 0
