"""Corpus operators against brute force. All texts are made up for the tests."""

import random
import re
import time
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from audiencelens.llm import components, decontamination, language_model, licenses, neighbors, packing, personal_data
from audiencelens.llm import quality, repeats, similar, token_files, tokens

SCHEMA = "doc_id long, text string, tile string, count string, label string, ids string"
PASSAGE = "the quick brown fox jumps over a lazy dog while seven wizards quietly boil green tea near old harbour walls"


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7)))
    vocabulary = [word() for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = prose(200)
    near = base.split()
    near[50] = "Changed."
    texts = [prose(rng.randint(5, 120)) for _ in range(40)]
    texts += [base, base, " ".join(near), base + " and more", f"{prose(30)} {PASSAGE}. {prose(9)}", PASSAGE.upper()]
    texts += [None, "", "  \n", "one", "one two", "One TWO", "é ü　ß <|ENDOFTEXT|> don't", "ab" * 5_000, "x " * 9_000, "7" * 6_000]
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", None, "c") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def encoded(rows):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokens.tokenizer_path())
    return {i: np.array([*known.encode(t or "", add_special_tokens=False).ids, 1], np.uint32) for i, t in rows}


def test_packing_keeps_every_id_once(docs, rows, none):
    ids = encoded(rows)
    pieces = packing.pack_documents(docs, length=256, open_windows=4).collect()
    for i, own in ids.items():
        parts = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in parts) == own.tobytes()
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) == 256 and sum(v < 256 for v in sequences.values()) <= 1
    assert packing.pack_documents(none).count() == 0


def test_token_files_round_trip(spark, docs, rows, none):
    found = token_files.read_token_files(spark, token_files.write_token_files(docs)).orderBy("doc_id").collect()
    at = 0
    for (i, own), row in zip(encoded(rows).items(), found, strict=True):
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (i, at, len(own), own.tobytes())
        at += len(own)
    assert token_files.read_token_files(spark, token_files.write_token_files(none)).count() == 0


def test_quality_separates_held_out_texts(spark, none):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    good = lambda: " ".join(word() for _ in range(60)).capitalize() + "."
    texts = [(i, good() if i % 2 else good().replace(" ", " | "), i % 2) for i in range(400)]
    table = spark.createDataFrame([*texts, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    trees = quality.fit_quality(table.drop("quality"), table.where("doc_id % 3 <> 1"))
    scored = table.where("doc_id % 3 = 1 or doc_id >= 900").select("doc_id", "quality", quality.quality_score(F.col("text"), trees).alias("s"))
    for row in scored.collect():
        assert 0 <= row.s <= 1
        assert row.doc_id >= 900 or (row.s >= 0.5) == (row.quality == 1)
    untaught = quality.fit_quality(none, none.select("doc_id", F.lit(1).alias("quality")))
    assert untaught.score(np.zeros((1, 3))) == pytest.approx(0.5)


def test_repeats_match_brute_force(docs, rows, none):
    seen, expected = set(), {}
    for i, text in rows:
        own = (text or "").encode()
        gone = bytearray(len(own))
        for k in range(len(own) - 99):
            part = own[k : k + 100]
            if part in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(part)
        expected[i] = bytes(b for b, g in zip(own, gone) if not g)
    found = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert all(r.n_bytes - len(r.kept) == sum(s.last - s.first for s in r.spans) for r in found)
    assert repeats.remove_repeats(none).count() == 0
    twice = repeats.remove_repeats(docs.where("doc_id = 40").unionAll(docs.where("doc_id = 40")))
    assert all(r.n_bytes == len(r.kept) for r in twice.collect())


def test_repeated_rows_keep_the_first_copy_of_a_passage(spark):
    rng = random.Random(6)
    made = lambda: "".join(rng.choice("abcdefgh ") for _ in range(400))
    shared, before, after, other, last = (made() for _ in range(5))
    table = [(1, before + shared + after)] * 3 + [(2, other + shared + last)]
    found = repeats.remove_repeats(spark.createDataFrame(table, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in found)
    assert kept[:3] == table[:3]
    assert len(kept[3][1]) <= 800


def test_repeated_bytes_are_compared_before_they_are_dealt():
    texts = ["-" * 300_000, *(f"{i} {'=' * 5_000}" for i in range(50))]
    batch = repeats.pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    assert sum(part.nbytes for part in repeats._dealt(iter([batch]), 1)) < 20_000


def test_suffix_levels_find_earlier_strings():
    levels, seen = repeats.SuffixLevels(), set()
    rng = np.random.default_rng(1)
    for _ in range(30):
        batch = rng.integers(0, 400, 25).astype(np.uint64)
        found = levels.add(batch)
        for value, was in zip(batch.tolist(), found):
            assert was == (value in seen)
            seen.add(value)
        assert all(len(a) >= 2 * len(b) for a, b in zip(levels.levels, levels.levels[1:]))


def test_personal_data_is_found_and_masked(spark):
    text = (
        "a.b@mail.example.com 10.0.0.256 10.0.0.255 paid 4111 1111 1111 1111 to +1 (394) 555-4006 "
        'token = "abcdef123456" https://x.example.com/~jo x@y @z.w GB82 WEST 1234 IBAN: GB82 WEST 1234 5698 7654 32'
    )
    found = [(text[a:b], kind) for a, b, kind in personal_data.find_spans(text)]
    assert found == [
        ("a.b@mail.example.com", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (394) 555-4006", "phone"),
        ("abcdef123456", "secret"), ("https://x.example.com/~jo", "link"), ("GB82 WEST 1234 5698 7654 32", "iban"),
    ]
    table = spark.createDataFrame([("é a@b.co, 1.2.3.4",), ("",), (None,)], "text string")
    assert [r[0] for r in table.select(personal_data.without_personal_data(F.col("text"))).collect()] == ["é <email>, <ip>", "", None]
    assert [r[0] for r in table.select(personal_data.listed(personal_data.personal_data(F.col("text")))).collect()] == [
        "email:2:8,ip:10:17", "", ""]


def jaccard_classes(rows, size, percent):
    sets, root = {}, {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        root[i] = i
        for j in sets:
            both = len(sets[i] & sets[j])
            if j != i and both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_similar_groups_match_all_pairs(docs, rows, none, size, percent):
    found = similar.similar_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == jaccard_classes(rows, size, percent)
    if size == 5:
        assert similar.similar_groups(none).count() == 0


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    other = "another text of several words that nothing else in here is like"
    lone = "this one has no id and neither has its only copy in the table"
    rows = [(3, PASSAGE), (3, PASSAGE), (5, PASSAGE), (None, PASSAGE), (3, other), (None, lone), (None, lone), (None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, PASSAGE), (3, other), (None, lone), (None, None)], key=str)


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(similar, "TILE_SETS", 8)
    monkeypatch.setattr(similar, "PIVOTS", 2)
    words = [f"w{k}" for k in range(120)]
    texts = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1 :]])) for i in range(40)]
    # A chain at the edge of the group, and texts that are too far from all others.
    texts += [(40 + i, " ".join([*words[: 115 - 9 * i], *(f"end{k}" for k in range(5 + 9 * i))])) for i in range(6)]
    texts += [(50 + i, " ".join([*words[:70], *(f"own{i}x{k}" for k in range(50))])) for i in range(6)]
    found = similar.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == jaccard_classes(texts, 5, 80)


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    words = PASSAGE.split()
    words[6] = words[13] = "other"
    texts = [f"before it {' '.join(words)} after", PASSAGE, " ".join(words[:7]), "the quick a lazy dog near old walls", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, PASSAGE), (8, "too short"), (9, None), (None, PASSAGE)], "item_id long, text string")
    for size in (20_000, 1):
        found = docs.select("doc_id", F.inline(decontamination.benchmark_overlaps(F.col("text"), items, size))).orderBy("doc_id").collect()
        assert [(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in found] == [(0, 7, 2, 20, 18), (1, 7, 0, 20, 20)]
    assert docs.select(F.size(decontamination.benchmark_overlaps(F.col("text"), items.limit(0))).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_every_overlap_of_13_words_fits_a_mask():
    masks = [int(m, 2) for m in decontamination.MASKS]
    best = {(0, 0): 0}  # (last 8 words, equal ones up to 13): best sum of +1 and -3 that fits no mask
    for _ in range(80):
        longer = {}
        for (last, equal), total in best.items():
            for same in (0, 1):
                now = (last << 1 | same) & 255
                if not any(now & m == m for m in masks):
                    key = now, min(equal + same, 13)
                    longer[key] = max(longer.get(key, -1000), total + (1 if same else -3))
        best = longer
        assert all(total < 0 for (_, equal), total in best.items() if equal == 13)


@pytest.mark.parametrize("size, share", [(8, 0.2), (16, 0.1), (16, 0.2), (20, 0.2), (30, 0.2), (40, 0.25)])
def test_benchmark_overlaps_follow_the_rule_wherever_words_differ(size, share):
    rng = np.random.default_rng(size)
    for at in range(60):
        same = np.arange(size) % 4 != 3 if at == 0 else rng.random(size) >= share
        words = [f"w{i}" for i in range(size)]
        text = " ".join(["before", *(w if s else f"other{w}" for w, s in zip(words, same)), "after"])
        total = np.concatenate([[0], np.cumsum(same)])
        due = [total[b] - total[a] for a in range(size) for b in range(a + 1, size + 1) if total[b] - total[a] >= 0.75 * (b - a)]
        due = max([n for n in due if n >= min(13, 0.75 * size)], default=None)
        found = decontamination.Benchmark([1], [" ".join(words)]).overlaps(decontamination.pa.array([text]))[0]
        assert [o["n_equal"] for o in found] == ([] if due is None else [due])


def test_language_model_beats_word_shares(spark, docs, rows, none):
    rng = random.Random(4)
    made = [(i, " ".join(rng.choice((["le", "la", "mot"], ["the", "of", "word"])[i % 2]) for _ in range(50))) for i in range(200)]
    every = [*made, *((1000 + i, t) for i, t in rows)]
    table = spark.createDataFrame(every, "doc_id long, text string")
    split = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in every if i % 5 for w in split(t))
    total = sum(counts.values())
    norm = total + 0.5 * (len(counts) + 1)
    found = {r.doc_id: r for r in language_model.score_texts(table, table.where("doc_id % 5 <> 0")).collect()}
    for i, text in every:
        own = split(text)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), total)
        assert found[i].n_known == sum(w in counts for w in own)
        assert found[i].base_score == pytest.approx(sum(log10((counts[w] + 0.5) / norm) for w in own))
    held_out = [found[i] for i, _ in made if i % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(none, none).count() == 0


def test_language_model_chances_sum_to_one_and_follow_the_context():
    rng = np.random.default_rng(2)
    # Two groups of units, which alternate; the nearest token before tells which comes.
    unit = rng.integers(0, 2, 20_000) * 4 + rng.integers(0, 4, 20_000)
    before = rng.integers(0, 8, (20_000, language_model.CONTEXT)).astype(np.int32)
    before[:, 0] = (unit + 4) % 8
    model = language_model.fit_log_bilinear(unit, before, 8, np.ones(8))
    chances = np.exp(model.log_chances(before[:500]))
    assert chances.sum(axis=1) == pytest.approx(np.ones(500), abs=1e-4)
    right = chances[np.arange(500)[:, None], unit[:500, None] // 4 * 4 + np.arange(4)].sum(axis=1)
    assert right.min() > 0.8


def test_language_model_learns_from_every_token(spark, monkeypatch):
    # Made-up texts; learning begins with no example at all.
    monkeypatch.setattr(language_model, "EXAMPLES", 0)
    texts = [(k, " ".join(["so", "it", "goes", "on"] * 200)) for k in range(50)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    row = language_model.score_texts(table, table).first()
    assert row.score > 0.97 * row.base_score
    unit, owner = np.array([3, 1, 0, 0, 2, 0]), np.array([0, 0, 0, 1, 2, 2])
    before = np.zeros((6, language_model.CONTEXT), np.int32)
    before[1, 0], before[2, :2], before[5, 0] = 3, (1, 3), 2
    units, voices = language_model._spans(unit, before, owner)
    at = np.argwhere(units >= 0)
    assert units[units >= 0].tolist() == unit.tolist()
    assert [voices[r, c : c + language_model.CONTEXT][::-1].tolist() for r, c in at] == before.tolist()


def test_neighbors_reach_nearly_all(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 16))
    points[5] = points[6] = points[0]
    table = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, []), (9006, [1.0, 2.0])]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = neighbors.nearest_neighbors(vectors, vectors.where("vec_id % 100 = 0 or vec_id > 9000"), query_block=6).collect()
    right = 0
    for q in range(0, 1500, 100):
        apart = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert [s for _, _, s in own] == pytest.approx([apart[v] for _, v, _ in own])
        right += len({v for _, v, _ in own} & set(np.argsort(apart, kind="stable")[:10].tolist()))
    assert right >= 0.9 * 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0][:2] == [5, 6]
    assert {r.query_id for r in found} == set(range(0, 1500, 100))
    assert neighbors.nearest_neighbors(vectors.limit(0), vectors).count() == 0


def test_neighbors_are_found_in_dense_groups_alone_and_in_small_tables(spark):
    rng = np.random.default_rng(8)
    large = rng.normal(size=(3000, 64))
    large[:1000] = large[0] + 0.05 * rng.normal(size=(1000, 64))
    large[1000:1020] *= 8
    for points, asked in ((large, [*range(0, 1000, 50), *range(1000, 1020)]), (large[1500:1506], range(6)), (large[1500:1511], range(11))):
        vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
        found = neighbors.nearest_neighbors(vectors, vectors.where(F.col("vec_id").isin(*asked))).collect()
        for group in (asked[:20], asked[20:]):
            right, due = 0, 0
            for q in group:
                apart = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
                apart[q] = np.inf
                nearest = set(np.argsort(apart)[: min(10, len(points) - 1)].tolist())
                own = {r.vec_id for r in found if r.query_id == q}
                assert len(own) == len(nearest)
                right, due = right + len(own & nearest), due + len(nearest)
            assert right >= 0.97 * due


def test_licenses_are_found_by_phrase_and_notice(spark, none):
    texts = [
        "Under the MIT License. Under the MIT-License!", "Licensed under the Apache License, Version 2.0.", "cc by nc cc by nc",
        "This work is licensed under the GNU General Public License, version 3.", "under the license mit", "", None,
        "This work is now licensed under the GNU General Public License, version 3.", "ümlaut under the mit license",
    ]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(table).collect()}
    assert found == {
        0: (8, 2, 0, 4, "mit", "mit"), 1: (8, 1, 3, 3, "apache-2", "apache-2"), 2: (6, 2, 0, 3, "cc-by-nc", "cc-by-nc"),
        3: (12, 0, None, None, "", "gpl-3"), 4: (4, 0, None, None, "", ""), 5: (0, 0, None, None, "", ""),
        6: (0, 0, None, None, "", ""), 7: (13, 0, None, None, "", "gpl-3"), 8: (5, 1, 1, 1, "mit", "mit"),
    }
    assert licenses.scan_licenses(none).count() == 0


def test_words_are_split_at_ascii_space_only(rows):
    import pyarrow as pa

    from audiencelens.llm.words import text_bytes, words

    data, offsets = text_bytes(pa.array([t for _, t in rows], pa.string()))
    found = words(data, offsets)
    for (_, text), a, b in zip(rows, found.first[:-1], found.first[1:]):
        own = [data[s:e].tobytes() for s, e in zip(found.start[a:b], found.end[a:b])]
        assert own == re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_words_of_two_letters_and_their_mirror_images_differ(spark):
    word = "a"
    swapped = str.maketrans("ab", "ba")
    for _ in range(10):
        word += word.translate(swapped)
    texts = [(1, word), (2, word.translate(swapped)), (3, f"x {word} {word.translate(swapped)}")]
    table = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = token_files.read_token_files(spark, token_files.write_token_files(table)).collect()
    assert {r.doc_id: bytes(r.ids) for r in found} == {i: own.tobytes() for i, own in encoded(texts).items()}


def test_links_take_time_in_proportion():
    began = time.monotonic()
    assert personal_data.find_spans("http://" + "a." * 500_000) == []
    assert time.monotonic() - began < 1
    found = personal_data.find_spans("see http://a.example/~user or ftp://me@host/x, http://a./~no")
    assert [s for s in found if s[2] == "link"] == [(4, 26, "link"), (30, 46, "link")]


def test_large_group_of_near_copies_has_few_links(spark):
    rng = random.Random(3)
    base = [str(rng.random()) for _ in range(400)]
    texts = []
    for k in range(300):
        own = list(base)
        own[rng.randrange(400)] = f"changed{k}"
        texts.append((k, " ".join(own)))
    table = spark.createDataFrame(texts, "doc_id long, text string")
    bands = similar.band_count(80)
    named = table.mapInArrow(lambda b: similar._named(b, 5, bands), "doc_id long, n_shingles long, set_id long, bands array<long>")
    links = similar._key_links(named.select("doc_id", F.explode("bands").alias("key"))).collect()
    assert len(links) < 3 * len(texts)
    assert {r.component_id for r in similar.similar_groups(table).collect()} == {0}


@pytest.mark.parametrize("pages", [600, 1200])
def test_pages_of_one_template_are_dealt_once(spark, monkeypatch, pages):
    monkeypatch.setattr(similar, "TILE_SETS", 64)
    rng = random.Random(pages)
    template = [f"menu{k}" for k in range(60)]
    texts = [(k, " ".join([*template, *(str(rng.random()) for _ in range(45))])) for k in range(pages)]
    texts += [(pages + k, texts[k][1].replace("menu59", "menu60")) for k in range(20)]
    dealt, links = [], similar._links
    monkeypatch.setattr(similar, "_links", lambda t, tiles, *a: dealt.append(tiles.count()) or links(t, tiles, *a))
    found = similar.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k % pages for k in range(pages + 20)}
    assert sum(dealt) < 2 * len(texts)


def test_long_chains_join_in_few_steps(spark, monkeypatch):
    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    steps, written = [], components.written
    monkeypatch.setattr(components, "written", lambda df, job: steps.append(job) or written(df, job))
    found = components.connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(nodes, 0)
    assert len(steps) < 25
