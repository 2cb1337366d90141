"""Label the languages of texts, word by word.

The script of a word leaves the languages that use it.  Letter trigrams and whole words,
counted over all labelled documents, score the word in each of them, and a Viterbi search
with a penalty for switching finds the most likely sequence of languages, so that a text in
several languages falls into spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.llm.text import SLICE_BYTES, Words, slices, words
from snapvault.session import read_table

BUCKETS = 1 << 16  # for trigrams, and as many again for words
SWITCH_PENALTY = 12.0
SPANS = "array<struct<lang: string, start: long, end: long>>"
LETTER = re.compile(r"[^\W\d_]")
SCRIPTS = ("latin", "greek", "cyrillic", "hebrew", "arabic", "indic and thai", "kana", "han", "hangul", "other")
# First UTF-8 byte of the letters of each script.
FIRST_BYTES = {0: range(0xC3, 0xCA), 1: range(0xCD, 0xD0), 2: range(0xD0, 0xD5), 3: range(0xD6, 0xD8), 4: range(0xD8, 0xDC),
               5: (0xE0,), 6: (0xE3,), 7: range(0xE4, 0xEA), 8: range(0xEA, 0xEE), 9: (0xE1,)}
_SCRIPT = np.zeros(256, np.int64)
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[97:123] = True
for _script, _bytes in FIRST_BYTES.items():
    _SCRIPT[list(_bytes)] = _script
    _IS_LETTER[list(_bytes)] = True
_IN_WORD = _IS_LETTER.copy()
_IN_WORD[0x80:0xC0] = True  # the further bytes of a letter


@dataclass
class Features:
    """For each word its letters, script and bucket; for each byte the bucket of its trigram, or -1."""

    found: Words
    letters: np.ndarray
    script: np.ndarray
    word: np.ndarray
    trigram: np.ndarray


def features(column: pa.Array) -> Features:
    found = words(column, lower=True)
    inside = np.where(_IN_WORD[found.data], found.data, 0).astype(np.uint32)
    around = np.concatenate([[0], inside, [0]]).astype(np.uint32)
    codes = (around[:-2] << np.uint32(16)) | (around[1:-1] << np.uint32(8)) | around[2:]
    trigram = ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    trigram[inside == 0] = -1
    if not len(found.start):
        none = np.zeros(0, np.int64)
        return Features(found, none, none, none, trigram)
    letters = np.add.reduceat(_IS_LETTER[found.data].astype(np.int64), found.start)
    script = np.maximum.reduceat(_SCRIPT[found.data], found.start)
    word = BUCKETS + (found.hashes() >> np.uint64(48)).astype(np.int64)
    return Features(found, letters, script, word, trigram)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language and feature of a partition; scripts follow the buckets."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2 * BUCKETS + len(SCRIPTS), np.int64))
    for batch in batches:
        for part in slices(batch, "text"):
            f = features(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            own = np.asarray(langs.indices)
            by_byte = np.repeat(own[f.found.row], f.found.end - f.found.start) if len(f.found.row) else own[:0]
            at = np.repeat(f.found.start - np.concatenate([[0], np.cumsum(f.found.end - f.found.start)[:-1]]),
                           f.found.end - f.found.start) + np.arange(len(by_byte)) if len(by_byte) else own[:0]
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                total, mine = counts[lang], (own[f.found.row] == i) & (f.letters > 0)
                grams = f.trigram[at[by_byte == i]]
                total[:BUCKETS] += np.bincount(grams[grams >= 0], minlength=BUCKETS)
                total[BUCKETS : 2 * BUCKETS] += np.bincount(f.word[mine] - BUCKETS, minlength=BUCKETS)
                total[2 * BUCKETS :] += np.bincount(f.script[mine], minlength=len(SCRIPTS))
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                         ["lang", "feature", "n"])


@dataclass
class Model:
    """``languages``; log-probability of each feature by language (the last row is 0); languages of each script."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def learn_languages(labelled: DataFrame) -> Model:
    """Count features over all rows with a ``text`` and a ``lang``.

    What reaches the driver has at most a row per language and feature, whatever the corpus.
    """
    counts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(
        _count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((2 * BUCKETS + len(SCRIPTS), max(len(names), 1)))
    table[np.asarray(counts["feature"]), [names.index(x) for x in counts["lang"].to_pylist()]] = np.asarray(counts["n"])
    scores = np.zeros((2 * BUCKETS + 1, len(names)), np.float32)
    for part in (slice(0, BUCKETS), slice(BUCKETS, 2 * BUCKETS)):
        own = table[part, : len(names)] + 0.5
        scores[part] = np.log(own / own.sum(axis=0))
    scripts = table[2 * BUCKETS :, : len(names)]
    return Model(names, scores, scripts >= 0.001 * np.maximum(scripts.sum(axis=0), 1))


def word_scores(f: Features, model: Model) -> np.ndarray:
    """Log-likelihood of every word in every language; 0 for words without letters."""
    if not len(f.found.start):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.scores[f.trigram], f.found.start, axis=0) + model.scores[f.word]
    scores -= scores.max(axis=1, keepdims=True)
    allowed = model.allowed[f.script]
    scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 4 * SWITCH_PENALTY
    scores[f.letters == 0] = 0
    return scores


def best_sequences(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best label of every word, where each change of label within a text costs ``penalty``.

    ``first`` tells where the words of each text begin.  All texts advance together, the
    longest first, so that a step is a few array operations.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    n, k = scores.shape
    origin, moved, labels = np.zeros(n, np.int16), np.zeros((n, k), bool), np.zeros(n, np.int16)
    last = np.zeros((len(sizes), k), np.float32)
    for t in range(longest):
        m = active[t]
        at, before = start[:m] + t, last[:m]
        if t:
            top = before.argmax(axis=1)
            other = before[np.arange(m), top][:, None] - penalty
            origin[at], moved[at] = top, other > before
            before = np.maximum(before, other)
        last[:m] = before + scores[at]
    state = last.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        m = active[t]
        at, now = start[:m] + t, state[:m]
        labels[at] = now
        state[:m] = np.where(moved[at, now], origin[at], now)
    return labels


def _label(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Model = model.value
        names = known.languages
        for batch in batches:
            for part in slices(batch, "text", 4 * SLICE_BYTES // max(4, len(names))):
                f = features(part.column("text"))
                n, row = part.num_rows, f.found.row
                labels = best_sequences(word_scores(f, known), f.found.first)
                weight = np.bincount(row * len(names) + labels, f.letters, n * len(names)).reshape(n, len(names))
                best, total = weight.argmax(axis=1), weight.sum(axis=1)
                some = [t is not None and bool(LETTER.search(t)) for t in part.column("text").to_pylist()]
                share = np.where(total > 0, weight.max(axis=1) / np.maximum(total, 1), 0.0)
                # Offsets in code points: count the bytes that begin one.
                points = np.concatenate([[0], np.cumsum((f.found.data & 0xC0) != 0x80)])
                begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                ends = np.concatenate([begins[1:], [len(row)]]).astype(int) - 1 if len(begins) else begins
                sizes = np.bincount(row[begins], minlength=n)
                starts = points[np.concatenate([[0], np.cumsum(_text_bytes(part))])[row[begins]]] if len(begins) else begins
                spans = pa.StructArray.from_arrays(
                    [pa.array([names[i] for i in labels[begins]], pa.string()), pa.array(points[f.found.start[begins]] - starts),
                     pa.array(points[f.found.end[ends]] - starts)], ["lang", "start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([names[b] if s else "und" for b, s in zip(best, some, strict=True)], pa.string()),
                     pa.array(np.where(some, share, 0.0)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), spans)],
                    ["doc_id", "lang_pred", "score", "spans"])
    return run


def _text_bytes(part: pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.binary_length(part.column("text")), 0))


def label_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` (language, start, end in code points) of every document.

    The prediction is the language with most letters, the score its share of them.  Texts that
    are null or have no letter get ``und`` and 0, and so do all where the model knows no
    language.  Repeated rows stay repeated.
    """
    if not model.languages:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.array().cast(SPANS).alias("spans"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _label(shared), f"doc_id long, lang_pred string, score double, spans {SPANS}")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every row of ``documents``; a quarter of them is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return label_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
