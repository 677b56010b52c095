"""The corpus jobs over a folder of tables, against brute force. All rows are made up."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from audiencelens.llm import quality, queries

PIECES = [
    "mail a.b-c@x-y.example.org", "a@b", "@@x.y", "a@b.c@d.e", "10.0.0.255", "256.1.1.1", "1.2.3.4.5", "01.002.3.4", "4111 1111 1111 1111",
    "4111-1111-1111-1112", "1234", "+1 (555) 010-9999", "+44 20 7946", "+49.30.1234567890123", "password = hunter2hunter2", "ÄÖ+1", "12.5 ",
    "Under the MIT license: MIT!", "apache license, version 2", "CC-BY-NC", "cc by", "under the mit", "\n", "", "mit license mit apache license version 2",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(12)
    texts = [None, "", *PIECES, *("".join(rng.choice([" ", "", ", "]) + rng.choice(PIECES) for _ in range(rng.randint(2, 9))) for _ in range(300))]
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    prose = [" ".join(word() for _ in range(50)).capitalize() + "." for _ in range(60)]
    texts += [*prose, *(t.replace(" ", " | ") for t in prose), *prose[:5], *(t[:-8] + " changed." for t in prose[5:9])]
    root = tmp_path_factory.mktemp("corpus")
    ids = range(len(texts))
    write = lambda name, **columns: pq.write_table(pa.table(columns), root / f"{name}.parquet")
    write("documents", doc_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string()))
    good = [int(t in prose or "changed" in t) if len(t or "") > 200 else None for t in texts]
    write("labels", doc_id=pa.array(ids, pa.int64()), quality=pa.array(good, pa.int32()), toxic=pa.array([0] * len(texts), pa.int32()))
    write("benchmark", item_id=pa.array([1, 2, None], pa.int64()), text=pa.array([prose[20], None, ""], pa.string()))
    return str(root), dict(enumerate(texts)), prose


def base_spans(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits))
        if 14 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_base_kinds_of_personal_data(spark, folder):
    root, texts, _ = folder
    for row in queries.personal_data_spans(spark, root).collect():
        due = base_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(due).encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in due) for k in ("email", "ip", "card", "phone")]
        assert set(due) <= set(row.spans.split(","))


def test_license_phrases(spark, folder):
    root, texts, _ = folder
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for row in queries.license_notices(spark, root).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, at + len(p.split()) - 1, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((a for a, _, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_trees_are_walked_like_one_row_at_a_time():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(800, 6)).round(1)
    trees = quality.fit_trees(rows, (rows[:, 2] + rows[:, 4] ** 2 > 0.7).astype(float))
    for row, score in zip(rows[:200], trees.score(rows[:200])):
        total = trees.start
        for feature, limit, value in zip(trees.feature, trees.limit, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += value[node - len(feature)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


@pytest.mark.parametrize("columns", [{}, {"_row": 1, "n_chars": 1, "component_id": 1, "label": "x"}])
def test_pipeline_of_odd_rows(spark, folder, tmp_path, columns):
    from pyspark.sql import functions as F

    root, texts, prose = folder
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumns({name: F.lit(value) for name, value in columns.items()})
    docs = docs.unionAll(docs.where("doc_id % 50 = 0")).unionAll(docs.where("doc_id = 30").withColumn("doc_id", F.lit(None).cast("long")))
    new = str(tmp_path)
    docs.write.parquet(f"{new}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{new}/{name}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, new).select("doc_id").distinct().collect()}
    first = {text: min(i for i, t in texts.items() if t == text) for text in prose}
    assert {first[t] for t in prose} - {first[prose[20]]} <= kept
    assert first[prose[20]] not in kept
    repeated = {i for i, t in texts.items() if t in first and first[t] != i}
    assert repeated and not repeated & kept


def test_pipeline_of_an_empty_table(spark, folder, tmp_path):
    root, new = folder[0], str(tmp_path)
    for name, rows in (("documents", 0), ("labels", 9), ("benchmark", 0)):
        spark.read.parquet(f"{root}/{name}.parquet").limit(rows).write.parquet(f"{new}/{name}.parquet")
    assert corpus_pipeline.run(spark, new).count() == 0
