"""Find personal data: e-mail and IP addresses, card and phone numbers, and what stands where they stand.

Fixed formats give the base entities.  They are also the seeds of a bootstrapped search
for identifiers in other formats: the words around seeds become patterns, patterns and the
instances they surround score each other over a few rounds, and patterns that hardly ever
surround anything else label further identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.llm.storage import stored
from snapvault.session import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOTABLE = re.compile(r"[0-9@]")
# Digits in groups, joined by a space, dot, hyphen or brackets.
GROUPS = re.compile(r"[0-9]++(?:\)?[\x20.-]?\(?[0-9]++)*+")
# The part of a spelled-out address after its first name, as in "jane (at) mail (dot) com".
SPELLED = re.compile(r"\s?[\[({]\s?at\s?[\])}]\s?[\w-]+(?:\s?[\[({]\s?dot\s?[\])}]\s?[\w-]+|\.[\w-]+)+", re.IGNORECASE)
MAX_DIGITS = 24
PHONE_DIGITS = 15
EDGES = "\"'`.,;:!?()[]{}<>*#$%&|="
CONTEXT_CHARS = 80

Span = tuple[int, int, int]  # kind as its place in KINDS, start, end


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_entities(text: str) -> list[Span]:
    """Entities in the four fixed formats, leftmost and without overlap within a kind, in order."""
    found: list[Span] = []
    if not NOTABLE.search(text):
        return found
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((0, start, end))
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m.group().split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m.group())) <= 15:
            found.append((3, *m.span()))
    return found


def _pieces(row: str, at: int) -> Iterator[tuple[int, int]]:
    """Cut a long row of digit groups into numbers: where its groups repeat in size, else before a 0 or bracket."""
    groups = [(at + w.start(), at + w.end(), len(_digits(w.group())), w.group()[0] in "0(") for w in re.finditer(r"\S+", row)]
    sizes = [g[2] for g in groups]
    for n in range(1, len(groups) // 2 + 1):
        if 5 <= sum(sizes[:n]) <= PHONE_DIGITS and len(sizes) % n == 0 and sizes == sizes[:n] * (len(sizes) // n):
            yield from ((groups[i][0], groups[i + n - 1][1]) for i in range(0, len(groups), n))
            return
        if sum(sizes[:n]) > PHONE_DIGITS:
            break
    start, end, digits = at, at, 0
    for a, b, size, begins in groups:
        if digits and (digits + size > PHONE_DIGITS or begins and digits >= 5):
            yield start, end
            start, digits = a, 0
        end, digits = b, digits + size
    yield start, end


def other_identifiers(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Words and groups of words that hold at least 5 digits, and spelled-out addresses, which touch no known entity.

    Digits in groups are one identifier up to :data:`MAX_DIGITS`; longer rows are cut into numbers.
    """
    end, at, taken = 0, 0, sorted((a, b) for _, a, b in known)
    spelled = [m.span() for m in SPELLED.finditer(text)] if "(" in text or "[" in text or "{" in text else []
    for a, b in spelled:
        start = a
        while start and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < a and not any(x < b and start < y for x, y in taken):
            yield start, b
    for gap_end, next_start in [*taken, (len(text), len(text))]:
        for m in GROUPS.finditer(text, at, max(at, gap_end)):
            parts = [m.span()] if len(_digits(m.group())) <= MAX_DIGITS else _pieces(m.group(), m.start())
            for start, stop in parts:
                if stop <= end or stop - start < 2:
                    continue
                start = max(start, end)
                while start > end and not text[start - 1].isspace():
                    start -= 1
                end = stop
                while end < len(text) and not text[end].isspace():
                    end += 1
                token = text[start:end]
                a = start + len(token) - len(token.lstrip(EDGES))
                b = end - (len(token) - len(token.rstrip(EDGES)))
                if a > start and text[a - 1] == "(" and text.count(")", a, b) > text.count("(", a, b):
                    a -= 1
                while taken and taken[0][1] <= a:
                    taken.pop(0)
                if len(_digits(text[a:b])) >= 5 and not (taken and taken[0][0] < b):
                    yield a, b
        at = max(at, next_start)


def contexts(text: str, start: int, end: int) -> list[str]:
    """The patterns that an instance supports: one or two words before it, and one after."""
    first, last = max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS)
    while first and not text[first - 1].isspace():  # whole words only
        first -= 1
    while last < len(text) and not text[last].isspace():
        last += 1
    before = text[first:start].lower().rsplit("\n", 1)[-1].split()
    after = text[end:last].lower().split("\n", 1)[0].split()
    out = [" ".join(before[-n:]) + " _" for n in (1, 2) if len(before) >= n]
    return out + ["_ " + w for w in after[:1] if w.strip(EDGES)]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[str, str, str]] = []
        for text in batch.column("text"):
            text = text.as_py()
            known = base_entities(text) if text else []
            spots = [(KINDS[k], a, b) for k, a, b in known]
            spots += [("", a, b) for a, b in other_identifiers(text or "", known)]
            rows += [(p, text[a:b], kind) for kind, a, b in spots for p in contexts(text, a, b)]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["pattern", "instance", "kind"])


def learn_patterns(documents: DataFrame, rounds: int = 2, confidence: float = 0.8, min_seeds: int = 5,
                   min_share: float = 1e-4) -> dict[str, str]:
    """Patterns that almost only surround one kind of identifier, with that kind.

    A pattern needs ``min_seeds`` different seeds and ``min_share`` of all seeds, which bounds
    the number of patterns by ``3 / min_share`` for a corpus of any size.
    """
    seen = stored(documents.select("text").mapInArrow(_occurrences, "pattern string, instance string, kind string")
                  .groupBy("pattern", "instance", "kind").agg(F.count("*").alias("n")), "identifier-contexts")
    seeds = seen.where("kind <> ''").select("instance", "kind").distinct().withColumn("belief", F.lit(1.0))
    least = max(min_seeds, min_share * seeds.count())
    sizes = seen.groupBy("pattern").agg(F.count("*").alias("instances")).where(F.col("instances") >= least)
    beliefs = seeds
    for _ in range(rounds):
        scores = stored(
            seen.drop("kind").join(beliefs, "instance").groupBy("pattern", "kind").agg(F.sum("belief").alias("hits"))
            .where(F.col("hits") >= least).join(sizes, "pattern")
            .select("pattern", "kind", (F.col("hits") / (F.col("instances") + 1)).alias("score"))
            .where(F.col("score") >= confidence), "identifier-patterns")
        found = seen.where("kind = ''").drop("kind").join(scores, "pattern").groupBy("instance", "kind").agg(F.max("score").alias("belief"))
        beliefs = seeds.unionAll(found)
    return {r.pattern: r.kind for r in scores.collect()}


def find_entities(text: str, patterns: dict[str, str]) -> tuple[list[Span], list[Span]]:
    """Base entities, and all entities with those that ``patterns`` surround, both by kind and place."""
    base = base_entities(text)
    more = []
    if patterns:
        for a, b in other_identifiers(text, base):
            kind = next((patterns[p] for p in reversed(contexts(text, a, b)) if p in patterns), None)
            if kind:
                more.append((KINDS.index(kind), a, b))
    return base, sorted(base + more)


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def _report(patterns: dict[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [find_entities(t.as_py() or "", patterns) for t in batch.column("text")]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in both], pa.int64()) for k in range(len(KINDS))]
            names = [_named(base) for base, _ in both]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([sha256(n.encode()).hexdigest() for n in names], pa.string()),
                 pa.array([_named(spans) for _, spans in both], pa.string())],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"],
            )
    return run


def report_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: the number of base entities of each kind, a digest of their places, and all spans.

    Spans read ``kind:start:end`` in code points, by kind and start.  Null texts count as empty;
    repeated rows stay repeated.
    """
    kinds = ", ".join(f"n_{k} long" for k in KINDS)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _report(learn_patterns(documents)), f"doc_id long, {kinds}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    out, end = [], 0
    for a, b, kind in sorted((a, b, k) for k, a, b in spans):
        if a >= end:
            out += [text[end:a], f"<{KINDS[kind].upper()}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def _mask(patterns: dict[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (t := x.as_py()) is None else masked(t, find_entities(t, patterns)[1]) for x in batch.column("text")]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(texts, pa.string()))
            if "n_chars" in batch.schema.names:
                sizes = pc.utf8_length(batch.column("text")).cast(pa.int64())
                batch = batch.set_column(batch.schema.get_field_index("n_chars"), "n_chars", sizes)
            yield batch
    return run


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """All documents and columns, with the personal data in ``text`` masked and ``n_chars`` counted anew."""
    return documents.mapInArrow(_mask(learn_patterns(documents)), documents.schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    return report_personal_data(read_table(spark, folder, "documents"))
