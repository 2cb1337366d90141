"""Score the toxicity of texts, also where words are disguised.

Disguised words ("m0r0n", "i-d-i-o-t", "stuuupid") are read as the output of a noisy
channel: each character may stand for several letters, and a Viterbi search over this
lattice finds the word that a letter-trigram model of the whole corpus likes best.  The
restored text is then scored by the words and word beginnings that labelled documents hold.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.llm.storage import stored
from snapvault.llm.text import raw_bytes, slices
from snapvault.session import bounded_broadcast, read_table

# Letters that a character can stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
             "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SPACED = re.compile(r"(?<!\w)[a-z0-9@$!|](?:[ ._*-]{1,2}[a-z0-9@$!|]){2,}[ ._*-]{1,2}[a-z0-9@$](?!\w)")
TOKEN = re.compile(r"[a-z0-9@$!|+*]*(?:[a-z][0-9@$!|+*]|[0-9@$!|+*][a-z]|([a-z])\1)[a-z0-9@$!|+*]*")
SEVERAL_LETTERS = re.compile("[a-z].*[a-z]")
WORD = re.compile(r"[^\W\d_]+")
PUNCTUATION = "!|"
# What it costs, in the units of the letter model, to take a repeated character for a single one,
# and to take a digit or sign within a word for what it is.
REPEAT_COST = 6.0
BREAK_COST = 6.0
KNOWN_TOKENS = 100_000
PREFIXES = range(4, 9)
LABEL_LIMIT = 2_000_000
KEPT_WORDS = 300_000
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[65:91] = np.arange(1, 27)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27**3, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            codes = np.concatenate([[0, 0], _LETTER[raw_bytes(part.column("text"))[0]], [0]])
            counts += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(27**3)), pa.array(counts)], ["trigram", "n"])


def letter_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others (0 stands for any other character), from all documents."""
    counts = documents.select("text").mapInArrow(_letters, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    table = np.full(27**3, 0.1)
    table[np.asarray(counts["trigram"])] += np.asarray(counts["n"])
    table = table.reshape(27, 27, 27)
    return np.log(table / table.sum(axis=2, keepdims=True))


def readings(token: str) -> Iterator[list[tuple[str, str, float]]]:
    """What each run of equal characters may stand for: letters (a blank for a break), the text and its cost.

    A run can always be what it is; digits and signs then end a word.
    """
    for run in re.finditer(r"(.)\1*", token):
        c, n = run.group(1), len(run.group())
        letters = c if "a" <= c <= "z" else DISGUISES.get(c, "")
        plain = [] if letters == c else [(" ", run.group(), BREAK_COST * (c not in PUNCTUATION))]
        yield plain + [(x * k, x * k, REPEAT_COST * (k < min(n, 2))) for x in letters for k in range(1, min(n, 2) + 1)]


def decode(token: str, letters: list) -> str:
    """The likeliest reading of a token: the path of highest probability through its lattice of readings."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in readings(token):
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in best.items():
            for said, written, cost in options:
                x, y, total = a, b, score - cost
                for letter in said:
                    z = ord(letter) - 96 if letter != " " else 0
                    total += letters[x][y][z]
                    x, y = y, z
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = (total, (path, written))
        best = after
    _, path = max(((score + letters[a][b][0], path) for (a, b), (score, path) in best.items()), key=itemgetter(0))
    out = []
    while path:
        path, written = path
        out.append(written)
    return "".join(reversed(out))


def decoder(letters: np.ndarray) -> Callable[[str], str]:
    """:func:`decode` with a memory, because most tokens come again."""
    table = letters.tolist()
    return lru_cache(KNOWN_TOKENS)(lambda token: decode(token, table))


def restore(text: str, read: Callable[[str], str]) -> str:
    """The text in lower case with its disguised words restored by a :func:`decoder`."""
    joined = lambda m: read(re.sub("[ ._*-]", "", m.group())) if SEVERAL_LETTERS.search(m.group()) else m.group()
    return TOKEN.sub(lambda m: read(m.group()), SPACED.sub(joined, text.lower()))


def _count_words(letters) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        read = decoder(letters.value)

        def counted() -> pa.RecordBatch:
            n = np.array(list(seen.values()), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(n[:, 0]), pa.array(n[:, 1])], ["word", "n", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                for word in set(WORD.findall(restore(text.as_py(), read))):
                    n = seen.setdefault(word, [0, 0])
                    n[0] += 1
                    n[1] += toxic
                if len(seen) > KEPT_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()
    return run


def _at_least(rate: Column, n: Column, z2: float = 4.0) -> Column:
    """Lower end of Wilson's interval for a rate seen in ``n`` cases."""
    return (rate + z2 / 2 / n - F.sqrt(z2 * (rate * (1 - rate) / n + z2 / 4 / n / n))) / (1 + z2 / n)


@dataclass
class Model:
    """Letter trigrams, and how often a document is toxic that holds a word or a rarer word with a beginning."""

    letters: np.ndarray
    words: dict[str, float]
    beginnings: dict[str, float]

    def word(self, word: str) -> float:
        if word in self.words:
            return self.words[word]
        return next((self.beginnings[word[:k]] for k in reversed(PREFIXES) if k < len(word) and word[:k] in self.beginnings), 0.0)

    def score(self, text: str, read: Callable[[str], str]) -> float:
        """The score of the worst word, in the text as it stands or as restored.

        The highest of many estimates is too high, so its odds are halved.
        """
        text = text.lower()
        found = set(WORD.findall(text))
        tokens = {re.sub("[ ._*-]", "", m.group()) for m in SPACED.finditer(text) if SEVERAL_LETTERS.search(m.group())}.union(
            m.group() for m in TOKEN.finditer(text))
        restored = [word for token in tokens if (word := read(token)) != token or token not in found]
        found.update(WORD.findall(" ".join(restored)))
        worst = max(map(self.word, found), default=0.0)
        return worst / (2 - worst)


def learn_toxicity(documents: DataFrame, labels: DataFrame, min_share: float = 1e-3) -> Model:
    """Learn from all documents with a label (``doc_id``, ``toxic``); equal texts count once.

    Only words in 3 toxic documents and ``min_share`` of them reach the driver, which bounds
    their number by the words of a document over ``min_share``.
    """
    spark = documents.sparkSession
    letters = spark.sparkContext.broadcast(letter_model(documents))
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = documents.where("text IS NOT NULL").select("doc_id", "text").join(bounded_broadcast(labels, LABEL_LIMIT), "doc_id")
    once = stored(labelled.groupBy(F.xxhash64("text").alias("key")).agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).drop("key"),
                  "toxicity-labels")
    words = stored(
        documents.where("text IS NOT NULL").select("doc_id", "text").join(bounded_broadcast(once, LABEL_LIMIT), "doc_id")
        .select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(_count_words(letters), "word string, n long, toxic long")
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "toxicity-words")
    least = max(3.0, min_share * (once.agg(F.sum("toxic")).first()[0] or 0))
    size = F.length("word")
    starts = F.transform(F.sequence(F.lit(PREFIXES[0]), F.least(size - 1, F.lit(PREFIXES[-1]))), lambda k: F.substring("word", F.lit(1), k))
    beginnings = stored(
        words.where(size > PREFIXES[0]).select(F.explode(starts).alias("start"), "toxic", (F.col("toxic") / F.col("n")).alias("rate"))
        .groupBy("start").agg(F.count("*").alias("words"), F.sum("rate").alias("rates"), F.sum("toxic").alias("toxic"))
        .where((F.col("words") >= 3) & (F.col("toxic") >= least))
        .select("start", _at_least(F.col("rates") / F.col("words"), F.col("words")).alias("rate")).where("rate >= 0.3"), "toxic-beginnings")
    begun = {r.start: r.rate for r in beginnings.collect()}
    model = Model(letters.value, {}, begun)
    common = words.where(F.col("toxic") >= least).where("toxic >= 0.2 * n").select("word", "n", "toxic")
    # Words that share a toxic beginning but are harmless themselves must be known too.
    harmless = words.where(F.col("toxic") < 0.2 * F.col("n")).where(F.col("n") >= least).where(size > PREFIXES[0]).select(
        "word", "n", "toxic", F.explode(starts).alias("start")).join(beginnings, "start", "left_semi").select("word", "n", "toxic").distinct()
    known = {r.word: (r.toxic + 4 * model.word(r.word)) / (r.n + 4) for r in common.unionAll(harmless).collect()}
    return Model(letters.value, known, begun)


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = decoder(model.value.letters)
        for batch in batches:
            for part in slices(batch, "text"):
                scores = pa.array([model.value.score(t.as_py() or "", read) for t in part.column("text")], pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])
    return run


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every document; null and empty texts score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _score(shared), "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of ``documents``; a fifth of the labels is held out from learning."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
