"""Toxicity, ranked search and vector codes. All rows are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from audiencelens.llm import queries, ranked_search, toxicity, vector_codes
from audiencelens.llm.reference_sql import RANKED_SEARCH


def words(rng, count):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(count))


# Toxicity: "zork" and "vexx" with any ending stand for offensive words.


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = []
    for k in range(600):
        parts = [words(rng, rng.randint(3, 9)) for _ in range(rng.randint(1, 8))]
        if k % 4 == 0:
            parts[rng.randrange(len(parts))] += f" {rng.choice(['zork', 'Vexx'])}{words(rng, 1)[:2]} é"
        rows.append((k, ". ".join(parts) + ".", int(k % 4 == 0), "x"))
    rows += [(None, "zork", 1, "x"), (900, None, 1, "x"), (901, "", None, "x"), (902, "?! \n 12", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, label string").repartition(3).cache()


def test_toxicity_is_learnt_from_document_labels(labelled):
    model = toxicity.fit_toxicity(labelled, labelled.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    found = labelled.where("doc_id % 3 = 1 or doc_id is null or doc_id >= 900").withColumn("found", toxicity.toxicity(F.col("text"), model))
    for row in found.collect():
        assert 0 <= row.found.score <= 1
        spans = [row.text[s.start : s.end] for s in row.found.sentences]
        if row.doc_id is not None and row.doc_id < 900:
            assert (row.found.score >= 0.5) == (row.toxic == 1)
            expected = [s for s in re.split(r"[.!?](?:\s|$)", row.text) if re.search("zork|Vexx", s)]
            assert spans == [s.strip() for s in expected]
        elif not re.search("[a-z]", row.text or ""):
            assert spans == [] and row.found.score < 0.5


def test_toxicity_score_combines_sentences(labelled):
    model = toxicity.fit_toxicity(labelled, labelled.select("doc_id", "toxic"))
    texts = ["zorka b. vexxo d\nabc ede!", "abc", "zork"]
    own = toxicity.sentences(pa.array(texts), model.vocabulary)
    vocabulary = [w.as_py().decode() for w in model.vocabulary]
    harmless = {k: math.exp(-model.leak) for k in range(3)}
    pieces = [(0, "zorka b"), (0, "vexxo d"), (0, "abc ede"), (1, "abc"), (2, "zork")]
    for text, piece in pieces:
        known = {w[:n] for w in piece.split() for n in toxicity.BEGINNINGS} & set(vocabulary)
        odds = model.bias + sum(model.weight[vocabulary.index(w)] for w in known)
        harmless[text] *= 1 - 1 / (1 + math.exp(-odds))
    assert [(t, texts[t][a:b]) for t, a, b in zip(own.text, own.start, own.end)] == pieces
    total = model.leak + np.bincount(own.text, model.risks(own), 3)
    assert np.exp(-total) == pytest.approx([harmless[k] for k in range(3)])


def test_toxicity_without_labels(labelled):
    none = labelled.limit(0)
    for docs, labels in ((labelled, none), (none, labelled), (none, none)):
        model = toxicity.fit_toxicity(docs, labels.select("doc_id", "toxic"))
        scores = [r.found.score for r in labelled.select(toxicity.toxicity(F.col("text"), model).alias("found")).collect()]
        assert scores == pytest.approx([0.5] * 604)
    assert none.select(toxicity.toxicity(F.col("text"), model)).count() == 0


# Ranked search


def brute_force_ranks(docs, items, best):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    own = [(i, Counter(terms(t))) for i, t in docs]
    own = [(i, c) for i, c in own if c]
    total, holding = sum(c.total() for _, c in own), Counter(t for _, c in own for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(own) + 2) / (2 * n + 1))) for t, n in holding.items()}
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, asked in wanted.items():
        scores = []
        for i, c in own:
            middle = 50 + 50 * c.total() * len(own) // total
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * middle)) for t in asked if t in c)
            scores.append((-score, i is None, i or 0))
        scores = sorted(s for s in scores if s[0] < 0)[:best]
        out |= {(item, rank, None if no_id else i, -score) for rank, (score, no_id, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("bucket", [3, 2_048])
def test_ranked_search_matches_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 30)
    monkeypatch.setattr(ranked_search, "RUN_ENTRIES", 200)
    rng = random.Random(8)
    vocabulary = words(rng, 60).split() + ["Ärger", "ärger", "x2", "İ"]
    text = lambda n: rng.choice([" ", "-", "_"]).join(rng.choice(vocabulary[: rng.randint(3, 64)]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(150)]
    docs += [docs[3], docs[3], (None, docs[3][1]), (500, None), (501, ""), (502, "?! ,"), (503, "q" * 9_000 + " x2" * 5_000)]
    items = [(k, text(rng.randint(1, 12))) for k in range(12)] + [(3, "x2"), (None, "ärger"), (90, None), (91, ""), (92, "unknownterm")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, rank string").repartition(3)
    found = ranked_search.ranked_search(table, spark.createDataFrame(items, "item_id long, text string"), best=7)
    assert {tuple(r) for r in found.collect()} == brute_force_ranks(docs, items, 7)
    assert found.count() == len(brute_force_ranks(docs, items, 7))


def test_ranked_search_of_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_search(some.limit(0), items).count() == 0
    assert ranked_search.ranked_search(some, items.limit(0)).count() == 0


def test_benchmark_search_matches_reference_sql(spark, sf0001):
    for name in ("documents", "benchmark"):
        duckdb.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{sf0001}/{name}.parquet'")
    expected = duckdb.sql(RANKED_SEARCH).fetchall()
    found = queries.benchmark_search(spark, sf0001).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


# Vector codes


def brute_force_codes(rows, parts, size, rounds):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0))
    vectors = [[math.floor(1024 * x) for x in r[1]] for r in kept]
    width = len(vectors[0]) // parts
    cut = [[v[k * width : (k + 1) * width] for v in vectors] for k in range(parts)]
    books = [[list(p) for p in own[:size]] for own in cut]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, book: min((square(p, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for own, book in zip(cut, books):
            groups = {}
            for p in own:
                groups.setdefault(nearest(p, book)[1], []).append(p)
            for k, group in groups.items():
                book[k] = [sum(xs) // len(group) for xs in zip(*group)]
    found = [[nearest(own[i], book) for own, book in zip(cut, books)] for i in range(len(kept))]
    errors = Counter()
    for row, own in zip(kept, found):
        errors[row[2]] += sum(e for e, _ in own)
    name = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted(
        ((r[0], "".join(f"{k:02x}" for _, k in own), sum(e for e, _ in own), errors[r[2]], name) for r, own in zip(kept, found)), key=str
    )


@pytest.mark.parametrize("rounds", [0, 4, 12])
def test_vector_codes_match_brute_force(spark, rounds):
    rng = random.Random(rounds)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    made = lambda: [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]
    rows = [(k, made(), rng.choice([1, 2, None])) for k in range(300)]
    rows += [(400, rows[0][1], 1), (401, [9e3] * 8, 2), (-5, [-0.0001] * 8, 3), (rows[7]), (None, made(), 1)]
    odd = [(500, None, 1), (501, [], 1), (502, [None] * 8, 1), (503, [float("nan")] * 8, 9), (504, [float("-inf")] * 8, 1)]
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame(rows + odd, schema).withColumn("code", F.lit("x")).repartition(4)
    found = vector_codes.compress_vectors(table, parts=2, size=16, rounds=rounds)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force_codes(rows, 2, 16, rounds)


def test_bounds_skip_most_comparisons_once_codebooks_settle():
    rng = np.random.default_rng(3)
    part = (rng.normal(size=(20, 4))[rng.integers(0, 20, 2_000)] * 1_000 + rng.normal(size=(2_000, 4)) * 20).astype(np.int64)
    history, code = [part[:20].copy()], np.zeros(2_000, np.int64)
    second, measured = np.zeros(2_000), np.full(2_000, -1)
    for _ in range(8):
        vector_codes.assign(part, history, code, second, measured)
        assert (code == vector_codes._squares(part, history[-1]).argmin(axis=1)).all()
        history.append(np.array([part[code == k].mean(axis=0) if (code == k).any() else history[-1][k] for k in range(20)]).astype(np.int64))
    assert (measured == 7).mean() < 0.2


def test_vector_codes_of_few_and_uneven_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    one = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 4, None)], schema)).collect()
    assert [(r.code, r.error, r.label_error) for r in one] == [("00000000", 0, 0)]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 4, 1), (2, [0.5] * 8, 1)], schema))
