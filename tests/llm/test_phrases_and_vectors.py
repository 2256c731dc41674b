"""Collocations, vector codes and top matches against plain versions of the same definitions.

All texts and vectors that aren't read from the test tables are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketcast.llm import balls, collocations, top_matches, vector_codes
from compare import assert_same_rows

DOCS = "doc_id bigint, text string, lang string, n bigint, phrase string"
VECTORS = "vec_id bigint, embedding array<float>, label int, v string, code string"


def _duck(folder, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_match_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(collocations.document_collocations(spark, path), _duck(path, "documents").sql(collocations.DOCUMENT_COLLOCATIONS_SQL).df())


def _plain_collocations(docs, least, covered):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for (lang, phrase), a in counts.items():
        longer = [n for (other, p), n in counts.items() if other == lang and len(p) == 3 and n >= least and phrase in (p[:2], p[1:])]
        if len(phrase) > 1 and a >= least and not any(100 * n >= covered * a for n in longer):
            cuts = [(10**6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((lang, " ".join(phrase), a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], total[lang], score))
    return sorted(rows)


def test_collocations_of_odd_texts(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["a", "b", "É", "New", "york", "x\x01y", "日本", "a"]
    texts = ["".join(w + str(s) for w, s in zip(rng.choice(vocabulary, 60), rng.choice([" ", "\t ", ". ", "\n", " ", " "], 60))) for _ in range(30)]
    rows = [(t, str(lang)) for t, lang in zip(texts, rng.choice(["en", "fr"], 30))]
    rows += [(None, "en"), ("", None), ("new york " * 3000, None), ("...", "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i // 2, t, lang, 5, "p") for i, (t, lang) in enumerate(rows)], DOCS)
    got = collocations.collocations(docs.repartition(5), least=4, top=None).collect()
    assert sorted((r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got) == _plain_collocations(rows, 4, 50)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_frequent_words_may_reach_over_many_ranges():
    # One word begins all records; every batch is a range of its own.
    batch = pa.RecordBatch.from_pydict({"record": [f"en\nthe\n{chr(97 + i)}\n" for i in range(9)], "n": [3] * 9})
    total = Counter()
    for at in range(0, 9, 2):
        for part in collocations._phrase_counts([batch.slice(at, 2)], least=10):
            total.update({tuple(r.values())[:4]: r["n"] for r in part.to_pylist()})
    assert total["en", "the", "", ""] == total["en", "", "", ""] == 27


@pytest.mark.parametrize("spread", [2, 300])
def test_nearest_entries_equal_a_full_search(spread):
    rng = np.random.default_rng(spread)
    x = np.floor(rng.normal(0, spread, (3000, 4)) + 20 * spread * rng.integers(0, 3, (3000, 1)))
    entries = x[:40].copy()
    entries[7] = entries[3]
    codes, sums, counts = balls.nearest_entries(balls.build_tree(x), entries)
    want = ((x[:, None] - entries) ** 2).sum(-1).argmin(1)
    assert (codes == want).all() and (counts == np.bincount(want, minlength=40)).all()
    assert all((sums[e] == x[want == e].sum(0)).all() for e in range(40))


def test_balls_hold_their_points():
    x = np.random.default_rng(1).integers(-50, 50, (2000, 4)).astype(float)
    tree = balls.build_tree(x)
    assert sorted(tree.order) == list(range(2000))
    for start, end, radius, total in zip(tree.start, tree.end, tree.radius, tree.total):
        inside = tree.points[start:end]
        assert (inside.sum(0) == total).all()
        assert np.sqrt(((inside - total / len(inside)) ** 2).sum(1)).max() <= radius + 1e-6


def _plain_codes(rows, parts, entries, rounds):
    usable = [(i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    usable.sort(key=lambda row: (row[0], row[1]))
    x = np.stack(np.split(np.array([v for _, v, _ in usable]), parts, axis=1))
    books = x[:, :entries].copy()
    assign = lambda: ((x[:, :, None] - books[:, None]) ** 2).sum(-1).argmin(-1)
    for _ in range(rounds):
        codes = assign()
        for p, e in np.ndindex(books.shape[:2]):
            if (codes[p] == e).any():
                books[p, e] = x[p][codes[p] == e].sum(0) // (codes[p] == e).sum()
    codes = assign()
    error = ((x - np.take_along_axis(books, codes[..., None], 1)) ** 2).sum((0, 2))
    by_label = Counter()
    for (_, _, label), e in zip(usable, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((i, "".join(f"{c:02x}" for c in codes[:, n]), int(error[n]), by_label[label], digest) for n, (i, _, label) in enumerate(usable))


def _vectors():
    rng = np.random.default_rng(5)
    centres = 3 * rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + 0.05 * rng.normal(size=8)], i % 4 or None, "v", "c") for i in range(400)]
    rows += [(1000 + i, rows[0][1], 1, None, None) for i in range(200)]
    return rows + [(2000, None, 1, "", ""), (2001, [], 1, "", ""), (2002, [None] + [0.5] * 7, 2, "", ""), (2003, [float("nan")] * 8, 2, "", ""), (2004, [float("-inf")] + [0.0] * 7, None, "", "")]


def test_vector_codes_match_plain_k_means(spark):
    rows = _vectors()
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = sorted(tuple(r) for r in vector_codes.vector_codes(vectors, parts=4, entries=16).collect())
    assert got == _plain_codes(rows, 4, 16, 2)
    few = sorted(tuple(r) for r in vector_codes.vector_codes(vectors.where("vec_id < 5"), parts=2).collect())
    assert few == _plain_codes(rows[:5], 2, 64, 2)
    assert vector_codes.vector_codes(vectors.where("vec_id >= 2000")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_matches_match_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(top_matches.embedding_matches(spark, path), _duck(path, "embeddings").sql(top_matches.EMBEDDING_MATCHES_SQL).df())


@pytest.mark.parametrize("group_queries, block_vectors", [(8192, 16384), (7, 100)])
def test_top_matches_of_odd_vectors(spark, monkeypatch, group_queries, block_vectors):
    monkeypatch.setattr(top_matches, "GROUP_QUERIES", group_queries)
    monkeypatch.setattr(top_matches, "BLOCK_VECTORS", block_vectors)
    rows = _vectors()
    # A repeated row and one without an id.
    vectors = spark.createDataFrame([*rows, rows[3], (None, rows[3][1], 1, "", "")], VECTORS).repartition(3)
    got = top_matches.top_matches(vectors, F.col("vec_id") % 10 == 0, top=3, pivots=12).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, *_ in rows[:600]}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q)[:3]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best
    pair = top_matches.top_matches(vectors.where("vec_id IN (10, 11)"), F.col("vec_id") == 10)
    assert [(r.query_id, r["rank"], r.vec_id) for r in pair.collect()] == [(10, 1, 11)]
    assert top_matches.top_matches(vectors.where("false"), F.lit(True)).count() == 0


def test_vectors_go_only_to_cells_that_need_them():
    x = np.array([[100.0, 0], [99, 1], [0, 100], [1, 99]])
    batch = pa.RecordBatch.from_pydict({"vec_id": [0, 1, 2, 3], "v": x.astype(int).tolist(), "block": pa.array([0] * 4, pa.int32())})
    placed = top_matches._place_vectors(
        [batch], x[[0, 2]], np.array([0, 1]), np.array([1, 1]), np.array([20.0, 20.0]), longest=1e4
    )
    assert [b["vec_id"].to_pylist() for b in placed] == [[0, 1], [2, 3]]
