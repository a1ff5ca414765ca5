"""Operators that compare or weigh documents with each other, against brute force."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np

from quarterbook.llm import mixing, ngram_join, vector_links, warc
from quarterbook.session import run_dir


def components(pairs, ids):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_near_copies_equal_all_pairs(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 3)
    found = {r.doc_id: r for r in ngram_join.join_documents(odd_docs.dropDuplicates(["doc_id"])).collect()}
    sets = {}
    for doc_id, text, *_ in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    ids = sorted(sets)
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :]
             if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links, group = collections.Counter(i for p in pairs for i in p), components(pairs, ids)
    assert {i: (r.n_links, r.group_id, r.kept) for i, r in found.items()} == {i: (links[i], group[i], group[i] == i) for i in ids}


def test_rows_given_twice_keep_all_links(spark):
    # Made-up texts: the first of each family is near all others, which aren't near each other.
    texts = []
    for family in range(8):
        words = [f"w{family}x{k}" for k in range(120)]
        texts.append(" ".join(words))
        for copy in range(5):
            changed = {10 + copy * 20, 20 + copy * 20}
            texts.append(" ".join("new" + w if k in changed else w for k, w in enumerate(words)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links, group = collections.Counter(i for p in pairs for i in p), components(pairs, range(len(sets)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_join.join_documents(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.n_links, r.group_id, r.kept) for r in found) == sorted(
        2 * [(i, 2 * links[i] + 1, group[i], group[i] == i) for i in range(len(sets))])


def test_one_of_each_group_stays_with_its_columns(odd_docs, no_docs):
    kept = ngram_join.keep_one_of_each(odd_docs)
    rows = kept.collect()
    assert kept.columns == odd_docs.columns and len(rows) == len({r.doc_id for r in rows})
    ids = {r.doc_id for r in rows}
    # One of the exact copies of 5, and one of the near copies of 7.
    assert len(ids & {5, *range(100, 106)}) == 1 == len(ids & {7, *range(200, 206)}) and {300, 301, 305} <= ids
    assert ngram_join.keep_one_of_each(no_docs).count() == 0


def test_shared_and_missing_ids_lose_no_text(spark):
    # Made-up texts of 40 words; the first is there three times, twice under an id that another text has too.
    texts = [" ".join(f"w{k}x{j}" for j in range(40)) for k in range(6)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (3, texts[4]), (3, texts[4]), (3, texts[5])]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = ngram_join.choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall


def test_vector_links_find_nearly_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_SIZE", 8)
    monkeypatch.setattr(vector_links, "TILE", 16)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    # Made-up near copies around the threshold, some exact copies.
    vectors = np.concatenate([base, base[:40] + 0.33 * rng.normal(size=(40, 16)), base[:40] + 0.1 * rng.normal(size=(40, 16)), base[:5]])
    rows = [(k, v.tolist(), k % 20 % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [], 0),
           (905, [None] * 16, 0), (906, (base[0] * 1e30).tolist(), 0)]
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    known = rows + [(906, base[0].tolist(), 0)]
    matrix = np.array([v for _, v, _ in known])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.array([x for _, _, x in known])
    near = (matrix @ matrix.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(known), dtype=bool)
    got = np.array([found[i].n_links for i, _, _ in known])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.95 * near.sum() > 0
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.link_vectors(empty).count() == 0


def test_visits_reach_the_recall_where_vectors_vary_little():
    rng = np.random.default_rng(2)
    for width, inner in ((384, 10), (128, 6)):
        # Made-up vectors with few inner dimensions, and partners right above the threshold that vary likewise.
        spread = rng.normal(size=(inner, width))
        vectors = vector_links.unit(rng.normal(size=(22_000, inner)) @ spread)
        base, aside = vectors[20_000:], vectors[rng.integers(0, 20_000, 2000)]
        aside = aside - (aside * base).sum(axis=1, keepdims=True) * base
        cosine = rng.uniform(0.93, 0.96, (2000, 1))
        near = cosine * base + np.sqrt(1 - cosine**2) * vector_links.unit(aside)
        index = vector_links.fit_index(vectors[:20_000], 400_000, 0.93, 0.98)
        there, back = index.nearest_cells(base), index.nearest_cells(near)
        met = (there == back[:, :1]).any(axis=1) | (back == there[:, :1]).any(axis=1)
        assert met.mean() >= 0.95


def test_cells_before_equal_a_full_ranking():
    rng = np.random.default_rng(4)
    index = vector_links.MultiIndex((rng.normal(size=(9, 4)), rng.normal(size=(7, 4))), 63)
    one, other = rng.normal(size=(50, 8)), rng.normal(size=(50, 8))
    rank = (index.nearest_cells(one) == index.nearest_cells(other)[:, :1]).argmax(axis=1)
    assert (vector_links.cells_before(index, one, other) == rank).all()


def test_mix_reaches_its_targets(spark, odd_docs, no_docs):
    rows = [(k, f"s{k % 3}" if k % 7 else None, "w " * (5 + k % 11)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").orderBy("doc_id").toPandas()
    again = mixing.mix(docs.repartition(5)).orderBy("doc_id").toPandas()
    assert (mix["taken"] == again["taken"]).all() and (mix["taken"] <= 3 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert abs(by_source["target"].sum() - mix["size"].sum()) < 1e-3
    assert (abs(by_source["taken"] - by_source["target"]) <= 20).all()
    assert mixing.mix(odd_docs).count() == odd_docs.count() and mixing.mix(no_docs).count() == 0
    assert set(mixing.mix_documents(odd_docs).columns) == set(odd_docs.columns)


def test_targets_of_small_sources_go_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 5.0, 10), ("b", 2.0, 1000), ("c", 1.0, 990)], "source string, weight double, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 1970 * 2 / 3, "c": 1970 / 3}


def test_archives_give_back_every_page(spark):
    texts = ["<p>same</p>" * 20] * 5 + [None, "", "short", "short", "<p>ü日</p>" * 9000, "a\r\n\r\nb\x00", "x" * 99, "x" * 99, "x" * 100, "x" * 100]
    rows = [(k * 3, f"http://site/{k} ä\n" if k % 4 else None, t) for k, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    path = run_dir(spark, "test-archives")
    warc.write_archives(warc.mark_revisits(pages), path)
    found = {int(re.findall(r"\d+", r.record_id)[0]): r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    first = {}
    for page, _, text in rows:
        payload, row = (text or "").encode(), found[page]
        origin = first.setdefault(payload, page) if len(payload) >= 100 else page
        assert row.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest() and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if origin == page else ("revisit", f"<urn:page:{origin}>"))
        assert row.payload == (bytearray(payload) if origin == page else None)
    none = run_dir(spark, "test-archives")
    warc.write_archives(warc.mark_revisits(pages.limit(0)), none)
    assert warc.read_archives(spark, none).count() == 0


def test_archives_have_a_largest_size_and_a_dictionary_each(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BATCHES", 5)
    draw = np.random.default_rng(1)
    # Made-up pages that hardly compress, some without an id; columns that archives have, too.
    rows = [(k if k % 50 else None, f"http://x/{k}", draw.bytes(40_000).hex(), "own", "own") for k in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, payload string").coalesce(1)
    path = run_dir(spark, "test-archives")
    warc.write_archives(warc.mark_revisits(pages), path)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) > 2 and max(sizes) < 5 * (warc.BATCH_BYTES + 50_000) + warc.DICTIONARY_BYTES
    assert sorted(r.payload.decode() for r in warc.read_archives(spark, path).collect()) == sorted(r[2] for r in rows)


def test_pages_without_an_id_stay_without(spark, tmp_path):
    rows = [(None, "u", "<p>made up</p>" * 20), (None, "u", None), (4, None, "<p>made up</p>" * 20), (9, None, "<p>made up</p>" * 20)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.page_archive(spark, str(tmp_path)).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in found), key=str) == sorted(
        [(None, "response", None), (None, "response", None), (4, "response", None), (9, "revisit", 4)], key=str)


def test_archives_are_plain_zstandard_frames():
    import zstandard

    records = [f"WARC/1.1 record number {k} with common words".encode() for k in range(300)]
    frames = list(warc.compress_records(iter(records)))
    archive = b"".join(f + warc.SEPARATOR.encode() for f in frames)
    assert list(warc.decompress_records(archive)) == records
    size = int.from_bytes(archive[4:8], "little")
    words = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    assert zstandard.ZstdDecompressor(dict_data=words).decompress(frames[1], max_output_size=1000) == records[1]
