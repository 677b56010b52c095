"""Toxicity of documents, learnt from labels of whole documents.

Only documents are labelled, yet few of a toxic document's sentences give offence.
So the model scores sentences, and a document is toxic if at least one of them is
(noisy or): its chance is 1 minus the product of all chances to be harmless. Fitting
that to the labels of documents teaches the model which sentences are to blame.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audiencelens.llm.storage import written
from audiencelens.llm.terms import LETTERS, terms
from audiencelens.llm.words import SLICE_BYTES, slices

SAMPLE_ROWS = 20_000
VOCABULARY, LEAST_TEXTS = 4_096, 5
BEGINNINGS = (4, 5, 6, 7)  # letters by which words are known, so that inflected forms count alike
STEPS, RATE, PENALTY = 600, 0.05, 2e-4
SPAN = "struct<start:int,end:int,score:double>"
RESULT = f"struct<score:double,sentences:array<{SPAN}>>"


@dataclass
class Sentences:
    """Sentences of several texts, and which words of the vocabulary each has. Words are
    known by their beginnings.

    ``text`` is the number of each sentence's text, ``start`` and ``end`` are its span
    in characters. ``sentence`` and ``word`` are parallel: one entry per sentence and
    distinct known word.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    word: np.ndarray


def sentences(texts: pa.Array, vocabulary: pa.Array) -> Sentences:
    """Split texts into sentences. One ends at a line break, and at a full stop,
    exclamation or question mark before white space. Those without letters count
    for nothing."""
    found = terms(texts, LETTERS)
    data = found.data
    blank = np.append((data == 32) | ((data >= 9) & (data <= 13)), True)
    stops = ((data == 33) | (data == 46) | (data == 63)) & blank[1:] | (data == 10)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    passed = np.concatenate([[0], np.cumsum(stops)])[found.start]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (passed[1:] != passed[:-1])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(new))[: len(firsts)] - 1

    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = np.array([0, *(len(t.as_py() or "") for t in texts)])
    before = np.cumsum(sizes)[text[firsts]]
    own = np.tile(np.cumsum(new) - 1, len(BEGINNINGS))
    places = np.concatenate([found.places(vocabulary, n) for n in BEGINNINGS])
    pairs = np.unique(own[places >= 0] * max(len(vocabulary), 1) + places[places >= 0])
    return Sentences(
        text[firsts],
        characters[found.start[firsts]] - before,
        characters[found.end[lasts]] - before,
        *np.divmod(pairs, max(len(vocabulary), 1)),
    )


@dataclass
class SentenceModel:
    """A weight per word. ``bias`` is the log odds of a sentence without known words,
    ``leak`` the risk of a text whose sentences are all harmless."""

    vocabulary: pa.Array
    weight: np.ndarray
    bias: float
    leak: float

    def risks(self, own: Sentences) -> np.ndarray:
        """Minus the log of each sentence's chance to be harmless."""
        return np.logaddexp(0, self.bias + np.bincount(own.sentence, self.weight[own.word], len(own.text)))


def fit_sentences(own: Sentences, labels: np.ndarray, vocabulary: pa.Array) -> SentenceModel:
    """Maximise the likelihood of the texts' labels, with a penalty on the weights'
    sizes, which leaves most of them at zero. Without texts of both labels, the score
    is the share of label 1, or one half without any."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = SentenceModel(vocabulary, np.zeros(len(vocabulary)), -np.inf, float(-np.log1p(-rate)))
    if not 0 < labels.sum() < len(labels):
        return model
    bias = np.log(0.1 * model.leak * len(labels) / max(len(own.text), 1))
    # Weights, bias and the log of the leak, by Adam on all texts at once.
    at = np.concatenate([model.weight, [bias, np.log(model.leak / 2)]])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, STEPS + 1):
        model.weight, model.bias, model.leak = at[:-2], at[-2], np.exp(at[-1])
        risks = model.risks(own)
        total = model.leak + np.bincount(own.text, risks, len(labels))
        slope = np.where(labels == 1, -1 / np.expm1(np.minimum(total, 700)), 1) / len(labels)
        own_slope = slope[own.text] * -np.expm1(-risks)
        by_word = np.bincount(own.word, own_slope[own.sentence], len(vocabulary))
        slopes = np.concatenate([by_word, [own_slope.sum(), slope.sum() * model.leak]])
        mean += 0.1 * (slopes - mean)
        square += 0.01 * (slopes**2 - square)
        pace = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        at = at - pace * mean / (1 - 0.9**step)
        if step > STEPS // 2:  # before, no sentence stands out enough to outweigh the penalty
            at[:-2] = np.sign(at[:-2]) * np.maximum(np.abs(at[:-2]) - pace[:-2] * PENALTY, 0)
    used = np.flatnonzero(at[:-2])
    return SentenceModel(vocabulary.take(pa.array(used)), at[used], float(at[-2]), float(np.exp(at[-1])))


def _telling_words(sample: DataFrame, most: int) -> pa.Array:
    """The beginnings of words that tell most about the label, by the likelihood ratio."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.split(lowered, r"[^a-z\x{80}-\x{10FFFF}]+"))
    own = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in BEGINNINGS]))))
    totals = sample.agg(F.count("*").alias("texts"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones"))
    counts = sample.select(F.explode(own).alias("word"), "label").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("k"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    n, k, rate = F.col("n"), F.col("k"), F.col("ones") / F.col("texts")
    told = part(k, n * rate) + part(n - k, n * (1 - rate))
    rows = counts.where((n >= LEAST_TEXTS) & (F.col("word") != "")).crossJoin(F.broadcast(totals)).select("word", told.alias("told"))
    chosen = rows.orderBy(F.desc("told"), "word").limit(most).collect()
    return pa.array([r.word.encode() for r in chosen], pa.large_binary())


def _training_rows(batches, vocabulary: pa.Array):
    """Per text: its label, how many sentences it has, and the known words of each
    sentence, as pairs of flat lists."""
    for batch in batches:
        for part in slices(batch, "text"):
            own = sentences(part["text"], vocabulary)
            count = np.bincount(own.text, minlength=part.num_rows)
            first = np.concatenate([[0], np.cumsum(count)])
            ends = pa.array(np.searchsorted(own.sentence, first).astype(np.int32))
            inner = own.sentence - first[own.text[own.sentence]]
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (inner, own.word)]
            yield pa.RecordBatch.from_arrays([part["label"], pa.array(count), *lists], names=["label", "count", "sentence", "word"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, most_words: int = VOCABULARY) -> SentenceModel:
    """Fit the model to labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1). At most
    ``sample_rows`` labelled rows are used, chosen by a hash of doc_id, and of their
    words the ``most_words`` that tell most. Rows with a null or another label, or
    without doc_id, are ignored.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows)
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    sample = written(docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").select("text", "label"), "toxicity")
    vocabulary = _telling_words(sample, most_words)
    schema = "label int, count long, sentence array<int>, word array<int>"
    rows = sample.mapInArrow(lambda b: _training_rows(b, vocabulary), schema).toArrow().combine_chunks()
    if not rows.num_rows:
        return fit_sentences(Sentences(*[np.zeros(0, np.int64)] * 5), np.zeros(0), vocabulary)
    label, count = rows["label"].to_numpy(), rows["count"].to_numpy()
    text = np.repeat(np.arange(len(label)), count)
    known = np.diff(rows["sentence"].combine_chunks().offsets.to_numpy())
    sentence, word = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("sentence", "word"))
    sentence += np.repeat(np.cumsum(count) - count, known)
    return fit_sentences(Sentences(text, text, text, sentence, word), label, vocabulary)


def toxicity(text: Column, model: SentenceModel) -> Column:
    """Each text's chance to be toxic, and its offending sentences: a struct of score
    (0 to 1) and sentences, an array of (start, end, score) in order.

    Sentences are listed from a score of one half. Spans count characters from 0, the
    end being exclusive. Null counts as empty; texts without letters have no sentences
    and the lowest score.
    """

    def scored(texts: pa.Array) -> pa.Array:
        totals, found, counts = [], [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", SLICE_BYTES):
            own = sentences(part["text"], model.vocabulary)
            risks = model.risks(own)
            totals.append(model.leak + np.bincount(own.text, risks, part.num_rows))
            bad = np.flatnonzero(-np.expm1(-risks) >= 0.5)
            found.append((own.start[bad], own.end[bad], -np.expm1(-risks[bad])))
            counts.append(np.bincount(own.text[bad], minlength=part.num_rows))
        start, end, score = (np.concatenate(v) for v in zip(*found)) if found else [np.zeros(0)] * 3
        spans = pa.StructArray.from_arrays(
            [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(score)], names=["start", "end", "score"]
        )
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts) if counts else [])]).astype(np.int32)
        total = np.concatenate(totals) if totals else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(-np.expm1(-total)), pa.ListArray.from_arrays(pa.array(ends), spans)], names=["score", "sentences"]
        )

    return arrow_udf(scored, RESULT)(text.cast("string"))
