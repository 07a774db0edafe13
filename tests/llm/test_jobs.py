"""The ready-made corpus jobs and the stages of the pipeline on small made-up tables with known answers."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from fathom.llm import jobs
from fathom.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(draw: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(draw.choices(letters, k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with ``documents``, ``pages`` and ``benchmark``, and the texts by id."""
    draw = random.Random(8)
    texts: dict[int, str | None] = {i: " ".join(words(draw, 60, "abcdefgh" if i % 2 else "nopqrstu")) + "\n \tRead MORE" for i in range(12)}
    passage, item = words(draw, 55), " ".join(words(draw, 30))
    texts[20] = " ".join(passage)
    texts[21] = " ".join(words(draw, 3) + passage + words(draw, 2))
    texts[22] = texts[23] = " ".join(words(draw, 70))
    texts[24] = texts[22].replace(texts[22].split()[-1], "changed")
    texts[25] = " ".join(words(draw, 20)) + " " + item + " " + " ".join(words(draw, 20))
    texts[26], texts[27], texts[28] = None, "", "12 + 34 = 46"
    texts[29] = "".join(map(chr, range(0x5000, 0x5100)))
    folder = str(tmp_path_factory.mktemp("tables"))
    langs = {i: None if i >= 26 else "xx" if i in range(0, 12, 2) else "yy" for i in texts}
    spark.createDataFrame([(i, t, langs[i], "s", 1) for i, t in texts.items()], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    urls = {1: "http://A.net/x?q", 2: "http://example.net/en/a", 3: "no url", 4: None}
    spark.createDataFrame([(i, u, "") for i, u in urls.items()], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, texts


def test_lines_and_passages(spark, tables):
    folder, texts = tables
    lines = {r.doc_id: r for r in jobs.drop_boilerplate_lines(spark, folder).collect()}
    assert set(lines) == set(texts)
    for i, text in texts.items():
        assert (lines[i].n_lines, lines[i].n_dropped, lines[i].kept_sha256) == ((2, 1, sha(text.split("\n")[0])) if i < 12 else (1, 0, sha(text or "")))
    passages = {r.doc_id: r for r in jobs.drop_earlier_passages(spark, folder).collect()}
    own = texts[21].split()
    assert (passages[21].n_words, passages[21].n_removed, passages[21].kept_sha256) == (60, 55, sha(" ".join(own[:3] + own[-2:])))
    assert (passages[23].n_removed, passages[23].kept_sha256) == (70, sha(""))
    assert (passages[22].n_removed, passages[22].kept_sha256, passages[26].n_words) == (0, sha(texts[22]), 0)
    assert {tuple(r)[:3] for r in jobs.locate_repeated_spans(spark, folder).collect()} == {(21, 3, 55), (23, 0, 70), (24, 0, 69)}


def test_copies_and_leaks(spark, tables):
    folder, texts = tables
    copies = {r.doc_id: r for r in jobs.mark_exact_copies(spark, folder).collect()}
    keep = {i: {22: 23, 26: 27}.get(i, i) for i in texts}
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in copies.items()} == {
        i: (k, 2 if i in (22, 23, 26, 27) else 1, i == k, sha(texts[i] or "")) for i, k in keep.items()}
    near = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.group_near_copies(spark, folder).collect()}
    assert (near[22], near[23], near[24], near[26]) == ((66, 22, True), (66, 22, False), (66, 22, False), (0, 26, True))
    assert {(r.doc_id, r.item_id) for r in jobs.find_benchmark_leaks(spark, folder).collect()} == {(25, 7)}


def test_languages_urls_and_shards(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in jobs.identify_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all(found[i].lang_pred == ("yy" if i % 2 else "xx") for i in range(12)) and {found[i].lang_pred for i in (26, 27, 28)} == {"und"}
    assert {tuple(r)[:5] for r in jobs.filter_urls(spark, folder).where("page_id < 3").collect()} == {
        (1, "a.net", "/x", "net/", "block"), (2, "example.net", "/en/a", "example.net/en/", "allow")}
    shards = jobs.assign_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in shards} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    slots = [sorted(r.slot for r in shards if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {len(texts) // 8, len(texts) // 8 + 1}


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"language": {26, 27, 28, 29}, "exact_copies": {22}, "near_copies": {21, 24}, "benchmark_leaks": {25}}
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns
        left -= gone[name]
        assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(left), name
        docs = kept
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == left
    assert all(sum(p.length for p in pieces if p.doc_id == i) == next(p.doc_tokens for p in pieces if p.doc_id == i) for i in left)
