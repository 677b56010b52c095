"""Log-probabilities of texts under a neural language model.

A log-bilinear model predicts each word from the five before it. The vocabulary grows with
the corpus, and each of its words has a vector by which it speaks for what follows. The
commonest words are predicted one by one, all others by their last two letters; within such
a group, words have their share of the training text. The model learns by noise-contrastive
estimation: from some examples first, and then, in many tasks at once, from every token of
the training text. What the tasks learnt is averaged. Batched matrix products then give
normalised log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.storage import written
from audiencelens.llm.tokens import WordTable
from audiencelens.llm.words import Words, mixed, slices, text_bytes, words

ALONE = 128  # words that are predicted one by one
GROUPS = 96  # groups of other words, by their last two letters; the rest is one more
END = -1  # ending of the end of a text
CONTEXT = 5
KNOWN_WORDS = 200_000  # words whose counts are sent to all tasks
HELD_WORDS = 1_000_000  # distinct words a task counts before it passes them on
COUNTED_BYTES = 4 << 20  # text counted at a time
END_WORD = np.uint64(0x5EED)
WIDTH, NOISE, BATCH, ROUNDS, RATE = 32, 64, 2_048, 10, 0.1
VOICES = 8  # words with vectors of their own, for each root of the number of words
EXAMPLES, GROWTH = 1_350, 0.3  # examples that learning begins with, times this power of the number of tokens
SPAN = 64  # neighbouring tokens that are learnt from together
SCORED = 512  # tokens scored at a time

_VALUES = [*(f"v{k}" for k in range(WIDTH)), "bias"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, the ending and the text of each token; an end closes each text."""
    data, offsets = text_bytes(texts)
    found = words(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    hashes = np.insert(found.hash, found.first[1:], END_WORD)
    endings = np.insert(_endings(data, found), found.first[1:], END)
    return hashes, endings, np.insert(owner, found.first[1:], np.arange(len(texts)))


def _endings(data: np.ndarray, found: Words) -> np.ndarray:
    """The last two bytes of each word, as one number, without a mark at its end."""
    lowered = np.where((data >= 65) & (data < 91), data + 32, data).astype(np.int64)
    letter = (lowered >= 128) | (lowered >= 97) & (lowered < 123)
    last = found.end - 1
    last = last - (~letter[last] & (last > found.start))
    return np.where(last > found.start, lowered[last - 1], 0) * 256 + lowered[last]


def _counted(batches: Iterator[pa.RecordBatch]):
    """Each word with its ending and count, joined over many slices of text."""
    held = np.zeros((3, 0), np.int64)

    def joined(rows: np.ndarray) -> np.ndarray:
        own, at, group = np.unique(rows[0], return_index=True, return_inverse=True)
        return np.stack([own, rows[1][at], np.bincount(group, rows[2], len(own)).astype(np.int64)])

    def shown(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names=["word", "ending", "count"])

    for batch in batches:
        for part in slices(batch, "text", COUNTED_BYTES):
            hashes, endings, _ = _tokens(part["text"])
            own = joined(np.stack([hashes.view(np.int64), endings, np.ones(len(hashes), np.int64)]))
            held = joined(np.concatenate([held, own], axis=1))
            if held.shape[1] > HELD_WORDS:
                yield shown(held)
                held = held[:, :0]
    yield shown(held)


@dataclass
class Vocabulary:
    """The commonest words by falling count, and what stands for every token.

    ``voices`` words have input vectors of their own. Units, which are predicted, are the
    end of a text, the commonest words and the groups.
    """

    hashes: np.ndarray
    counts: np.ndarray
    groups: np.ndarray  # endings that are groups, sorted
    voices: int

    def __post_init__(self):
        words = self.hashes != END_WORD
        rank = np.where(words, np.cumsum(words), 0)  # 0 is the end of a text
        self.alone = min(ALONE, int(words.sum()))
        self.unit = np.append(np.where(rank <= self.alone, rank, -1), -1)
        self.voice = np.append(np.where(rank <= self.voices, rank, -1), -1)
        self.units = 1 + self.alone + len(self.groups) + 1
        self.inputs = 1 + self.voices + len(self.groups) + 1  # an end stands before a text, too

    def table(self) -> WordTable:
        out = WordTable()
        out.add(self.hashes, np.arange(len(self.hashes), dtype=np.int32))
        return out

    def group(self, endings: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.groups, endings)
        known = self.groups[np.minimum(at, len(self.groups) - 1)] == endings if len(self.groups) else np.zeros(len(endings), bool)
        return np.where(known, at, len(self.groups))

    def read(self, place: np.ndarray, endings: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each token, and the inputs of the tokens before it in its text."""
        group = self.group(endings)
        unit, voice = self.unit[place], self.voice[place]
        unit = np.where(unit >= 0, unit, 1 + self.alone + group)
        voice = np.where(voice >= 0, voice, 1 + self.voices + group)
        before = np.zeros((len(place), CONTEXT), np.int32)
        for step in range(1, min(CONTEXT, len(place) - 1) + 1):
            before[step:, step - 1] = np.where(owner[step:] == owner[:-step], voice[:-step], 0)
        return unit, before


def _examples(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, share: float):
    """Units and contexts of a share of all tokens, chosen by hashes."""
    table = vocabulary.table()
    for batch in batches:
        for part in slices(batch, "text", COUNTED_BYTES):
            hashes, endings, owner = _tokens(part["text"])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
            begin = np.searchsorted(owner, owner)  # so that a text's examples don't depend on its neighbours
            chosen = np.flatnonzero(mixed(sums[1:] - sums[begin]) < np.uint64(min(share, 1 - 1e-9) * 2.0**64))
            near = (chosen[:, None] + np.arange(-CONTEXT, 1)).ravel()  # each with the tokens before it
            unit, before = vocabulary.read(table.find(hashes[near]), endings[near], np.where(near < 0, -1, owner[near]))
            unit, before = unit[CONTEXT :: CONTEXT + 1], before[CONTEXT :: CONTEXT + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(unit.astype(np.int32)), *(pa.array(c) for c in before.T)],
                names=["unit", *(f"before{k}" for k in range(CONTEXT))],
            )


def _added(into: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """One step of Adagrad for some rows, which may repeat."""
    order = np.argsort(rows.astype(np.uint16) if len(into) <= 1 << 16 else rows, kind="stable")  # short numbers sort faster
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    own, slope = rows[order][first], np.add.reduceat(slopes[order], first, axis=0)
    squares[own] += slope**2
    into[own] += RATE * slope / np.sqrt(squares[own])


@dataclass
class LogBilinear:
    """Vectors of inputs and units, and a weight for each place of the context."""

    inputs: np.ndarray
    places: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    def guess(self, before: np.ndarray) -> np.ndarray:
        return np.einsum("nkd,kd->nd", self.inputs[before], self.places)

    def log_chances(self, before: np.ndarray) -> np.ndarray:
        """Natural logarithms of the chances of all units after each context."""
        scores = self.guess(before) @ self.outputs.T
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return scores


class Lessons:
    """Steps of noise-contrastive estimation that change a model. ``share`` is that of each
    unit in the training text, from which false units are drawn."""

    def __init__(self, model: LogBilinear, share: np.ndarray, rng: np.random.Generator):
        self.model, self.rng = model, rng
        self.moved = [np.full_like(v, 1e-3) for v in (model.inputs, model.places, model.outputs, model.bias)]
        self.chance = np.cumsum(share / share.sum())
        self.level = np.log(NOISE * share / share.sum()).astype(np.float32)

    def _step(self, c: np.ndarray, guess: np.ndarray) -> np.ndarray:
        """Change what speaks for the units, and return where the guesses should go."""
        model, moved, level = self.model, self.moved, self.level
        false = np.minimum(np.searchsorted(self.chance, self.rng.random(NOISE)), len(level) - 1)
        up = 1 / (1 + np.exp((guess * model.outputs[c]).sum(axis=1) + model.bias[c] - level[c]))
        down = -1 / (1 + np.exp(level[false] - model.bias[false] - guess @ model.outputs[false].T))
        pull = (up[:, None] * model.outputs[c] + down @ model.outputs[false]) / len(c)
        units = np.concatenate([c, false])
        slopes = np.concatenate([up[:, None] * guess, down.T @ guess]) / len(c)
        _added(model.outputs, moved[2], units, slopes)
        _added(model.bias, moved[3], units, np.concatenate([up, down.sum(axis=0)]) / len(c))
        return pull

    def learn(self, unit: np.ndarray, before: np.ndarray) -> None:
        """Learn from units and their contexts."""
        model, vectors = self.model, self.model.inputs[before]
        pull = self._step(unit, np.einsum("nkd,kd->nd", vectors, model.places))
        _added(model.inputs, self.moved[0], before.ravel(), (pull[:, None] * model.places).reshape(-1, WIDTH))
        _added(model.places, self.moved[1], np.arange(CONTEXT), np.einsum("nkd,nd->kd", vectors, pull))

    def learn_spans(self, unit: np.ndarray, voice: np.ndarray) -> None:
        """Learn from spans of neighbouring tokens, one a row: their units (-1: none), and
        the inputs of these tokens and of those before the span."""
        model, vectors, real = self.model, self.model.inputs[voice], unit >= 0
        if not real.any():
            return
        parts = [slice(CONTEXT - 1 - k, CONTEXT - 1 - k + SPAN) for k in range(CONTEXT)]
        guess = sum(vectors[:, part] * place for part, place in zip(parts, model.places))
        pull, slopes = np.zeros_like(guess), np.zeros_like(vectors)
        pull[real] = self._step(unit[real], guess[real])
        for part, place in zip(parts, model.places):
            slopes[:, part] += pull * place
        _added(model.inputs, self.moved[0], voice.ravel(), slopes.reshape(-1, WIDTH))
        _added(model.places, self.moved[1], np.arange(CONTEXT), np.stack([np.einsum("std,std->d", vectors[:, part], pull) for part in parts]))


def _spans(unit: np.ndarray, before: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens as rows for ``Lessons.learn_spans``. Ends stand before each text, so no
    context reaches into another text."""
    place = np.arange(len(unit)) + CONTEXT * (owner + 1)
    rows = -(-(int(place[-1]) + 1 - CONTEXT) // SPAN)
    units, voices = np.full(CONTEXT + rows * SPAN, -1), np.zeros(CONTEXT + rows * SPAN, np.int32)
    units[place] = unit
    voices[place[:-1]] = before[1:, 0]  # the last token of a text is its end, 0
    windows = np.lib.stride_tricks.sliding_window_view(voices, SPAN + CONTEXT)[::SPAN]
    return units[CONTEXT:].reshape(rows, SPAN), windows


def fit_log_bilinear(unit: np.ndarray, before: np.ndarray, inputs: int, share: np.ndarray, seed: int = 3) -> LogBilinear:
    """Learn from examples: units and their contexts. ``share`` is that of each unit in
    the training text."""
    rng = np.random.default_rng(seed)
    draw = lambda *size: rng.normal(0, 0.1, size).astype(np.float32)
    places = np.full((CONTEXT, WIDTH), 1 / CONTEXT, np.float32)
    noise = (share / share.sum()).astype(np.float32)
    lessons = Lessons(LogBilinear(draw(inputs, WIDTH), places, draw(len(noise), WIDTH), np.log(noise)), share, rng)
    for _ in range(ROUNDS):
        order = rng.permutation(len(unit))
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            lessons.learn(unit[own], before[own])
    return lessons.model


def _taught(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, model: LogBilinear, share: np.ndarray):
    """What a task learns from all tokens of its texts: the rows of the model that it met,
    each times the number of tokens that it met them in."""
    table, lessons = vocabulary.table(), Lessons(model, share, np.random.default_rng(5))
    met = np.zeros(len(model.inputs)), np.zeros(len(model.outputs))
    tokens = 0
    for batch in batches:
        for part in slices(batch, "text", COUNTED_BYTES):
            hashes, endings, owner = _tokens(part["text"])
            unit, before = vocabulary.read(table.find(hashes), endings, owner)
            units, voices = _spans(unit, before, owner)
            order = lessons.rng.permutation(len(units))  # so that no step sees one text alone
            for at in range(0, len(order), BATCH // SPAN):
                own = order[at : at + BATCH // SPAN]
                lessons.learn_spans(units[own], voices[own])
            tokens += len(unit)
            met[0][:] += np.bincount(voices.ravel(), minlength=len(met[0]))
            met[1][:] += np.bincount(unit, minlength=len(met[1])) + 1e-3  # false units are met, too
    rows = np.concatenate([model.inputs, model.outputs, model.places]).astype(np.float64)
    bias = np.concatenate([np.zeros(len(model.inputs)), model.bias, np.zeros(CONTEXT)])
    weight = np.concatenate([*met, np.full(CONTEXT, tokens)])
    own = np.flatnonzero(weight)
    values = np.column_stack([weight, np.column_stack([rows, bias]) * weight[:, None]])[own]
    yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(v) for v in values.T)], names=["row", "weight", *_VALUES])


def _averaged(taught: DataFrame, model: LogBilinear) -> LogBilinear:
    """The model with each row as the tasks learnt it, by the number of tokens they met it in."""
    found = taught.groupBy("row").agg(*(F.sum(c).alias(c) for c in ["weight", *_VALUES])).toPandas()
    rows = np.concatenate([model.inputs, model.outputs, model.places])
    bias = np.concatenate([np.zeros(len(model.inputs), np.float32), model.bias])
    own, values = found["row"].to_numpy(np.int64), found[_VALUES].to_numpy() / found[["weight"]].to_numpy()
    rows[own] = values[:, :-1]
    biased = own < len(bias)
    bias[own[biased]] = values[biased, -1]
    inputs, outputs, places = np.split(rows, [len(model.inputs), len(bias)])
    return LogBilinear(inputs, places, outputs, bias[len(model.inputs) :])


def _scored(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, model: LogBilinear, within: np.ndarray, total: float):
    known, counts = vocabulary.table(), np.append(vocabulary.counts, 0)
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, endings, owner = _tokens(part["text"])
            place = known.find(hashes)
            own, before = vocabulary.read(place, endings, owner)
            rare, rows = place < 0, part.num_rows
            count = counts[place]
            size = np.where(rare, 0.0, np.log10(count + 0.5))
            learnt = np.concatenate([
                model.log_chances(before[k : k + SCORED])[np.arange(len(own[k : k + SCORED])), own[k : k + SCORED]]
                for k in range(0, len(own), SCORED)
            ]) / np.log(10)
            learnt = learnt + np.where(own > vocabulary.alone, size - within[own], 0.0)
            sums = [np.bincount(owner, w, rows) for w in (np.ones(len(own)), ~rare & (count > 0), size - total, learnt)]

            # One row for each rare word of a text; the text's sums go with the first.
            order = np.lexsort((hashes[rare], owner[rare]))
            word, text = hashes[rare][order], owner[rare][order]
            new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])) if len(word) else np.zeros(0, int)
            times = np.diff(np.append(new, len(word)))
            word, text = word[new], text[new]
            none = np.setdiff1d(np.arange(rows), text)
            word = np.concatenate([word, mixed(none.astype(np.uint64))])
            text, times = np.concatenate([text, none]), np.concatenate([times, np.zeros(len(none), np.int64)])
            first = np.zeros(len(text), bool)
            first[np.unique(text, return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(text)), pa.array(word.view(np.int64)), pa.array(times),
                 *(pa.array(np.where(first, s[text], 0.0)) for s in sums)],
                names=["doc_id", "word", "times", "n_tokens", "n_known", "base_score", "score"],
            )


def _commonest(counts: DataFrame) -> DataFrame:
    """The words with the highest counts, at most ``KNOWN_WORDS``; all of one count or none."""
    alike = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).limit(KNOWN_WORDS)
    alike = alike.toPandas()
    fit = alike["count"][alike["words"].cumsum() <= KNOWN_WORDS]
    return counts.where(F.col("count") >= int(fit.min())) if len(fit) else counts.limit(0)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, learnt from those of ``training``.

    Returns one row per doc_id: doc_id, n_tokens (words and one end), n_known (those
    that occur in training), train_tokens, base_score (each token by its share of the
    training text) and score (the model's).

    A null or empty text is its end alone. Rows that share a doc_id are added up.
    Without training texts, a model that has learnt nothing scores.
    """
    texts = lambda df: df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = texts(training).mapInArrow(_counted, "word long, ending long, count long")
    counts = written(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count")), "language_model")
    top = _commonest(counts).toPandas().sort_values(["count", "word"], ascending=[False, True])
    hashes, frequent = top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    sizes = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    train_tokens, kinds = int(sizes["tokens"].sum()), int(sizes["words"].sum())
    groups = np.sort(sizes[sizes["ending"] != END].sort_values(["tokens", "ending"])["ending"].to_numpy(np.int64)[-GROUPS:])
    vocabulary = Vocabulary(hashes, frequent, groups, min(int(VOICES * kinds**0.5), int((hashes != END_WORD).sum())))

    # Tokens and words of each unit; the words predicted one by one leave their groups.
    within = np.zeros((2, vocabulary.units))
    np.add.at(within.T, np.where(sizes["ending"] == END, 0, 1 + vocabulary.alone + vocabulary.group(sizes["ending"])), sizes[["tokens", "words"]])
    apart = (vocabulary.unit[:-1] > 0) & (vocabulary.unit[:-1] <= vocabulary.alone)
    rows = np.stack([frequent[apart], np.ones(apart.sum())], axis=1)
    np.subtract.at(within.T, 1 + vocabulary.alone + vocabulary.group(top["ending"].to_numpy(np.int64)[apart]), rows)
    within[:, vocabulary.unit[:-1][apart]] = rows.T
    names = ", ".join(f"before{k} int" for k in range(CONTEXT))
    share = EXAMPLES * train_tokens ** (GROWTH - 1) if train_tokens else 0.0
    parts = texts(training).mapInArrow(lambda b: _examples(b, vocabulary, share), f"unit int, {names}")
    found = parts.toPandas().to_numpy(np.int32)
    found = found[np.lexsort(found.T)]  # the same model in any order of arrival
    sizes_of_units = within[0] + 0.5
    begun = fit_log_bilinear(found[:, 0], found[:, 1:], vocabulary.inputs, sizes_of_units)
    schema = ", ".join(["row long", "weight double", *(f"{c} double" for c in _VALUES)])
    model = _averaged(texts(training).mapInArrow(lambda b: _taught(b, vocabulary, begun, sizes_of_units), schema), begun)
    total, within = float(np.log10(train_tokens + 0.5 * (kinds + 1))), np.log10(within[0] + 0.5 * (within[1] + 1))

    schema = "doc_id long, word long, times long, n_tokens double, n_known double, base_score double, score double"
    rows = texts(docs).mapInArrow(lambda b: _scored(b, vocabulary, model, within, total), schema)
    count = F.coalesce("count", F.lit(0))
    rare = F.col("times") * F.log10(count + 0.5)
    return rows.join(counts.select("word", "count"), "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("times")).otherwise(0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + rare).alias("base_score"),
        F.sum(F.col("score") + rare).alias("score"),
    )
