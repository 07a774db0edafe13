"""Corpus operators against brute force on small rows, with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest

from fathom.llm import (components, exact_copies, fixity, language, leaks, near_copies, packing, repeated_lines,
                        repeated_passages, repeated_spans, url_rules)

SCHEMA = "doc_id long, text string, lang string, kept string, n int"
WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts(n: int = 120) -> list[tuple]:
    """Invented documents: word salad with shared passages and lines, copies, near copies, and odd rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgäéß", k=draw.randint(2, 7))) for _ in range(900)]
    shared = " ".join(draw.choices(vocabulary, k=70))
    texts: list[str | None] = []
    for i in range(n):
        words = draw.choices(vocabulary, k=draw.randint(1, 160))
        if i % 7 == 0:
            words[5:5] = shared.split()[i % 5:60 + i % 11]
        text = " ".join(words)
        if i % 4 == 0:
            text += "\n  All rights Reserved \n\nend"
        if i % 10 == 9:
            text = texts[i - 1]
        if i % 10 == 8 and i > 20:
            own = texts[i - 11].split(" ")
            own[len(own) // 2] = "changed"
            text = " ".join(own)
        texts.append(text)
    texts += [None, None, "", " \t\n", "x" * 70_000, "word " * 30_000, "É\u00a0\x1c ́ a", "one two"]
    return [(i, t, "xx", "own", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_keep_the_largest_id(docs, rows, nothing):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.text_digest).hex())
           for r in exact_copies.mark_copies(docs, runs=40, fan_in=3).collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    assert exact_copies.mark_copies(nothing).count() == 0


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark, docs, rows):
    again = docs.union(docs.where("doc_id < 3")).union(spark.createDataFrame([(None, "alone", None, None, 1), (None, "", None, None, 1)], SCHEMA))
    left = exact_copies.drop_copies(again)
    assert left.columns == again.columns and {r.kept for r in left.collect()} == {"own", None}
    assert sorted(r.text or "" for r in left.collect()) == sorted({t or "" for _, t, *_ in rows} | {"alone"})


def test_lines_of_many_documents_go(docs, rows, nothing):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    found: dict[str, set] = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            found.setdefault(key(line), set()).add(i)
    for first in (False, True):
        expected = {}
        for i, text, *_ in rows:
            lines = (text or "").split("\n")
            left = [x for x in lines if not key(x) or len(found[key(x)]) < 10 or first and i == min(found[key(x)])]
            expected[i] = ("\n".join(left), len(lines), len(lines) - len(left))
        got = repeated_lines.drop_repeated_lines(docs, keep_first=first).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == expected
    assert repeated_lines.drop_repeated_lines(nothing).count() == 0


def test_a_full_filter_does_not_change_the_result(docs, monkeypatch):
    monkeypatch.setattr(repeated_lines, "_PART_BITS", 64)
    small = repeated_lines.drop_repeated_lines(docs, filter_bits=64).collect()
    assert sum(r.n_dropped for r in small) > 50
    monkeypatch.undo()
    assert sorted(small) == sorted(repeated_lines.drop_repeated_lines(docs).collect())


def repeats(rows: list[tuple], n: int) -> dict[int, tuple[list[str], list[bool]]]:
    """Per document its words, and which of them lie in a window of an earlier document."""
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][at:at + n]), i)
    out = {}
    for i, own in words.items():
        mark = [False] * len(own)
        for at in range(len(own) - n + 1):
            if first[tuple(own[at:at + n])] < i:
                mark[at:at + n] = [True] * n
        out[i] = own, mark
    return out


@pytest.mark.parametrize("n", [1, 5, 13])
def test_passages_of_earlier_documents_go(docs, rows, nothing, n):
    expected = {i: (" ".join(w for w, m in zip(own, mark) if not m), len(own), sum(mark))
                for i, (own, mark) in repeats(rows, n).items()}
    got = repeated_passages.drop_repeated_passages(docs, n_words=n).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected
    assert repeated_passages.drop_repeated_passages(nothing).count() == 0


def test_long_repeated_spans_are_located(docs, rows, nothing):
    expected = set()
    for i, (own, mark) in repeats(rows, 50).items():
        for run in re.finditer("1+", "".join("01"[m] for m in mark)):
            expected.add((i, run.start(), len(run[0])))
    assert len(expected) > 10
    assert {tuple(r) for r in repeated_spans.repeated_spans(docs).collect()} == expected
    assert repeated_spans.repeated_spans(nothing).count() == 0


@pytest.mark.parametrize("crowd", [2_000_000, 150])
def test_near_copies_form_the_components_of_all_links(docs, rows, nothing, crowd, monkeypatch):
    monkeypatch.setattr(near_copies, "_CROWD", crowd)
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = near_copies.group_near_copies(docs, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_copies.group_near_copies(nothing).count() == 0


def test_texts_far_from_the_head_of_a_crowded_neighbourhood_are_still_linked(spark, monkeypatch):
    """Twelve pairs of near copies that all meet under one head, which is similar to none of them."""
    monkeypatch.setattr(near_copies, "_CROWD", 100)
    draw = random.Random(3)
    texts = [(0, " ".join(str(draw.random()) for _ in range(60)))]
    for i in range(1, 25, 2):
        words = [str(draw.random()) for _ in range(60)]
        texts += [(i, " ".join(words)), (i + 1, " ".join(words[1:]))]
    docs = spark.createDataFrame(texts, "id long, text string")
    near = docs.selectExpr("0L AS head", "id")
    signed = near_copies.signatures(docs, 5)
    links = near_copies.confirmed_links(docs, near, signed, 5, 85)
    assert {(min(r), max(r)) for r in links.collect()} - {(i, i) for i in range(25)} == {(i, i + 1) for i in range(1, 25, 2)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 180)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    found = components.components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 180)}


def test_packing_round_trip(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).collect()
    windows: dict[int, list] = {}
    parts: dict[int, list] = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        parts.setdefault(p.doc_id, []).append(p)
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for p in sorted(parts.pop(i), key=lambda p: p.start):
            own = b"".join(x.to_bytes(4, "little") for x in ids[at:at + p.length])
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(own)) and p.length > 0
            at += p.length
        assert at == len(ids)
    assert not parts
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack(nothing, path).count() == 0


def test_languages_are_told_apart_on_unseen_text(spark, nothing):
    from pyspark.sql import functions as F
    draw = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    made = [(i, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(40)), lang, None, 1)
            for i, lang in enumerate(list(letters) * 60)]
    known = language.fit(spark.createDataFrame(made[:90] + [(None, None, "aa", None, 1), (5, "abc", None, None, 1)], SCHEMA))
    odd = [(900, None, None, None, 1), (901, "", None, None, 1), (902, "12 !?", None, None, 1)]
    got = (spark.createDataFrame(made[90:] + odd, SCHEMA)
           .select("doc_id", "lang", language.language(known, F.col("text")).alias("found")).collect())
    assert all(r.found.lang == (r.lang or "und") and 0 <= r.found.score <= 1 for r in got) and len(got) == 93
    unknown = language.fit(nothing)
    assert unknown.languages == [] and unknown.predict(language.Grams(3), ["abc", None])[0] == ["und", "und"]


def test_scripts_of_thousands_of_signs_are_told_apart(spark):
    """Signs that rarely come three times in the same order: single ones have to tell the scripts apart."""
    draw = random.Random(4)
    signs = {"aa": range(0x4E00, 0x5A00), "bb": range(0x5A00, 0x6600), "cc": range(0xAC00, 0xB800)}
    made = [(i, " ".join("".join(map(chr, draw.choices(signs[lang], k=3))) for _ in range(20)), lang, None, 1) for i, lang in enumerate(list(signs) * 400)]
    known = language.fit(spark.createDataFrame(made[:900], SCHEMA))
    found, _, share = known.predict(language.Grams(3), [m[1] for m in made[900:]] + ["abc def ghi"])
    assert found[:-1] == [m[2] for m in made[900:]]
    assert share[:-1].min() > 0.25 and share[-1] < 0.1


def test_a_rare_language_is_learned_beside_a_very_common_one(spark):
    docs = [(i, "abc bca cab", "aa", None, 1) for i in range(3000)] + [(5000 + i, "xyz zyx yxz", "bb", None, 1) for i in range(2)]
    known = language.fit(spark.createDataFrame(docs, SCHEMA), max_docs=100)
    assert known.languages == ["aa", "bb"]
    assert known.predict(language.Grams(3), ["cab abc", "yxz xyz"])[0] == ["aa", "bb"]


def test_benchmark_texts_are_found_even_if_reworded(spark, docs, rows):
    from pyspark.sql import functions as F
    draw = random.Random(3)
    fresh = lambda n: ["".join(draw.choices("hijklmno", k=6)) for _ in range(n)]
    items = [(i, " ".join(fresh(40))) for i in range(6)] + [(None, None), (77, "")]
    reworded = items[1][1].split()
    reworded[3:30:5] = fresh(6)
    filler = lambda: " ".join(draw.choices(rows[1][1].split() + rows[2][1].split(), k=60))
    extra = [(1000, f"{filler()} {items[0][1].upper()} {filler()}", None, None, 1),
             (1001, f"{filler()}\n{' '.join(reworded)}", None, None, 1), (1002, items[5][1], None, None, 1)]
    every = docs.union(spark.createDataFrame(extra, SCHEMA))
    finder = leaks.fit(every, spark.createDataFrame(items, "item_id long, text string"))
    found = every.select("doc_id", F.explode(leaks.leaked_items(finder, F.col("text"))).alias("x")).collect()
    assert {(r.doc_id, r.x.item_id) for r in found} == {(1000, 0), (1001, 1), (1002, 5)}


def in_order(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, cell by cell."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_no_benchmark_text_is_missed_in_unrelated_documents(spark, nothing):
    """All texts of 15 to 60 words that brute force finds, verbatim and reworded, and no others.  Texts and documents are made up."""
    from pyspark.sql import functions as F
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    often = [1 / (i + 3) for i in range(3000)]
    words = lambda n: draw.choices(vocabulary, often, k=n)
    items = [words(15 + i % 46) for i in range(92)]
    made = []
    for i, item in enumerate(items):
        held = list(item)
        for at in draw.sample(range(len(held)), int(len(held) * (0, 0.27, 0.4)[i % 3])):
            held[at] = words(1)[0]
        made.append(words(draw.randint(0, 60)) + held + words(draw.randint(0, 60)))
    expected = set()
    for i, doc in enumerate(made):
        for k in {i, *draw.sample(range(len(items)), 8)}:
            size = len(items[k])
            for at in range(0, len(doc), 16):
                near = doc[max(0, at - size):at + 32 + size]
                share = in_order(near, items[k]) / size
                if share >= 0.7 or share >= 0.5 and set(items[k][-max(1, size // 5):]) <= set(near):
                    expected.add((i, k))
    docs = spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(made)], "doc_id long, text string")
    others = spark.createDataFrame([(1000 + i, " ".join(words(200))) for i in range(2000)], docs.schema)
    finder = leaks.fit(docs.union(others), spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string"))
    found = docs.select("doc_id", F.explode(leaks.leaked_items(finder, F.col("text"))).alias("x")).collect()
    found = {(r.doc_id, r.x.item_id) for r in found}
    assert len(expected) > 60 and expected <= found and all(i == k for i, k in found - expected)
    assert leaks.fit(docs, nothing.select(F.col("doc_id").alias("item_id"), "text")).search(["a b"]) == [[]]


def test_urls_follow_the_longest_rule(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    cases = {"http://a.net/x": ("a.net", "/x", "net/", "block"), "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "https://example.com/de": ("example.com", "/de", None, "allow"), "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
             "https://x.org/fr/#/": ("x.org", "/fr/", "org/fr/", "allow"), "http://a.net": ("a.net", "", None, "allow"), "http://net/": ("net", "/", "net/", "block"),
             "http://a.net?x=/b": ("a.net", "", None, "allow"), "a.net/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
             "x://y://z.net/": ("y:", "//z.net/", None, "allow")}
    pages = spark.createDataFrame([(u, "own") for u in [*cases, *cases]], "url string, rule string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases) and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, {}).collect()} == {"allow"}


def test_fixity_audit_finds_only_the_damaged_records(spark):
    from pyspark.sql import functions as F
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * (i * 37 % 900)) for i in range(300)] + [(None, None, None)] * 2,
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages, per_file=90)
    sizes = {}
    for r in records.orderBy("file", "offset").collect():
        assert r.offset == sizes.get(r.file, 0) and int(re.search(rb"Content-Length: (\d+)", r.record)[1]) == len(r.record.split(b"\r\n\r\n", 1)[1]) - 4
        sizes[r.file] = r.offset + len(r.record)
    assert fixity.audit(records, records).count() == 0
    odd = records.where("record_id <> 'urn:page:7'").withColumn(
        "record", F.when(F.col("record_id") == "urn:page:8", F.lit(b"broken")).otherwise(F.col("record")))
    assert {(r.record_id, r.status) for r in fixity.audit(records, odd).collect()} == {("urn:page:7", "missing"), ("urn:page:8", "changed")}
    assert {(r.record_id, r.status) for r in fixity.audit(odd, records).collect()} == {("urn:page:7", "extra"), ("urn:page:8", "changed")}
    assert fixity.audit(records, records.limit(0)).count() == 302


def test_a_lost_record_does_not_make_later_ones_differ(spark):
    """The damage is made up: one record is lost, one is cut short, and all later ones of the file move up."""
    pages = spark.createDataFrame([(i, f"http://x/{i}", "a" * (i * 37 % 900)) for i in range(200)] + [(None, None, None)] * 2,
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages, per_file=90)
    moved, ends = [], {}
    for r in records.orderBy("file", "offset").collect():
        if r.record_id != "urn:page:7":
            record = r.record[:50] if r.record_id == "urn:page:8" else r.record
            moved.append((r.file, ends.get(r.file, 0), r.record_id, record))
            ends[r.file] = ends.get(r.file, 0) + len(record)
    replica = spark.createDataFrame(moved, records.schema)
    assert sorted((r.record_id, r.status) for r in fixity.audit(records, replica).collect()) == [("urn:page:7", "missing"), ("urn:page:8", "changed")]
    assert sorted((r.record_id, r.status) for r in fixity.audit(replica, records).collect()) == [("urn:page:7", "extra"), ("urn:page:8", "changed")]
