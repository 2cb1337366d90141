"""Find secrets in texts: passwords in assignments, access keys, hex keys, and strings that look random.

Three tests compare a long string with ordinary text of its length and encoding: how evenly it
uses its alphabet (chi-squared), how often it changes between kinds of characters (runs), and
how much a character resembles the one before it (serial correlation).  Which strings are
reported is decided over the whole corpus, so that few of them are ordinary text.  Everything
here is a column expression or an aggregate; no Python runs on the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapvault.llm.quality import let
from snapvault.llm.storage import stored
from snapvault.session import read_table

# Kinds of secrets in the order of a report, with their patterns; a key in an assignment has 12 characters or more.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": r"[A-Za-z0-9+/_-]{20,}",
}
KINDS = list(PATTERNS)
MIN_ASSIGNED = 12
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"

LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Alphabets of encodings, in the order they are tried.  A string in one case is read in lower case.
ALPHABETS = [DIGITS + LOWER[:6], LOWER, LOWER + "234567", LOWER + DIGITS, LOWER + LOWER.upper(), LOWER + DIGITS + LOWER.upper()]

# What ordinary text does: two of its characters agree this often, or twice as often as in a
# uniform alphabet; one character in ten is of another kind than the one before; neighbours correlate.
TEXT_AGREEMENT = 0.065
TEXT_CHANGES = 0.1
TEXT_CORRELATION = 0.5

CHUNK = 512  # elements of an array that are summed together
STEP = 0.25  # width of the classes of evidence, in powers of ten


def running_totals(sizes: Column) -> Column:
    """The sum of all elements up to each element.

    Summed by chunks, because an array that grows by one element is copied each time.
    """
    zero = F.lit(0).cast("long")

    def within(chunk: Column) -> Column:
        start = F.struct(zero.alias("sum"), F.array().cast("array<bigint>").alias("sums"))
        return F.aggregate(chunk, start, lambda a, x: F.struct(
            (a["sum"] + x).alias("sum"), F.concat(a["sums"], F.array(a["sum"] + x)).alias("sums")))

    def joined(chunks: Column) -> Column:
        before = lambda i: F.aggregate(F.slice(chunks, F.lit(1), i), zero, lambda a, c: a + c["sum"])
        return F.flatten(F.transform(chunks, lambda c, i: let(before(i), lambda b: F.transform(c["sums"], lambda x: x + b))))

    starts = F.sequence(F.lit(0), F.greatest(F.size(sizes) - 1, F.lit(0)), F.lit(CHUNK))
    return let(F.transform(starts, lambda at: within(F.slice(sizes, at + 1, F.lit(CHUNK)))), joined)


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``found`` of all matches, leftmost and without overlap; null without any.

    Splitting the text at the matches gives the gaps between them, whose lengths tell the places.
    """
    def places(found: Column) -> Column:
        sizes = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                           lambda m, gap: (F.length(gap) + F.length(m)).cast("long"))
        return F.zip_with(found, let(sizes, running_totals), lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")))

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places))


def unlike_text(string: Column) -> Column:
    """``size`` and ``alphabet`` (its size) of a string, and ``z``: its distance from ordinary text in standard deviations.

    ``z`` is the mean of the three tests, which in ordinary text deviates by 1 at most, however the
    tests depend on each other.  Null for digits alone, which are numbers.
    """
    def tested(s: Column) -> Column:
        n, k = F.length(s["letters"]).cast("double"), F.length(s["alphabet"]).cast("double")
        squares = F.aggregate(F.split(s["alphabet"], ""), F.lit(0.0), lambda a, c: a + F.pow(
            n - F.length(F.replace(s["letters"], c, F.lit(""))), F.lit(2.0)))
        chi2 = k * squares / n - n
        agree = F.greatest(F.lit(TEXT_AGREEMENT), 2 / k)
        pairs = n * (n - 1) / 2 * agree * (1 - agree) + 0.3 * n * (n - 1) * (n - 2) * agree * agree
        even = (k * (1 + (n - 1) * agree) - n - chi2) / (2 * k / n * F.sqrt(pairs))
        changes = (s["runs"] - 1 - TEXT_CHANGES * (n - 1)) / F.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) * (n - 1))
        codes = F.transform(F.split(s["letters"], ""), lambda c: F.instr(s["alphabet"], c) - (k + 1) / 2)
        zero = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum"))
        products = F.aggregate(codes, zero, lambda a, x: F.struct(x.alias("last"), (a["sum"] + a["last"] * x).alias("sum")), lambda a: a["sum"])
        serial = (TEXT_CORRELATION - products / (n - 1) * 12 / (k * k - 1)) * F.sqrt(n)
        return F.struct(n.cast("int").alias("size"), k.cast("int").alias("alphabet"), ((even + changes + serial) / 3).alias("z"))

    def encoded(plain: Column) -> Column:
        letters = F.when(plain.rlike("[a-z]") & plain.rlike("[A-Z]"), plain).otherwise(F.lower(plain))
        runs = reduce(lambda s, kind: F.regexp_replace(s, f"[{kind}]+", kind[0]), ("a-z", "A-Z", "0-9"), plain)
        alphabet = F.coalesce(*[F.when(letters.rlike(f"^[{a}]+$"), F.lit(a)) for a in ALPHABETS])
        found = F.struct(letters.alias("letters"), alphabet.alias("alphabet"), F.length(runs).alias("runs"))
        return F.when(plain.rlike("[A-Za-z]") & (F.length(plain) >= 10), let(found, tested))

    return let(F.translate(string, "+/_-", ""), encoded)


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def text_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``spans`` in fixed formats, and the long ``strings`` of every text with their tests."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *[matches(text, p).alias(k) for k, p in PATTERNS.items()])
    spans = []
    for at, kind in enumerate(KINDS[:-1]):
        kept = F.col(kind)
        if kind == "assign":
            kept = F.filter(kept, lambda m: F.length(F.regexp_extract(m["found"], PATTERNS["assign"], 1)) >= MIN_ASSIGNED)
        spans.append(F.coalesce(_spans(kept, at), F.array().cast(SPANS)))
    others = F.filter("random", lambda m: ~m["found"].rlike("^[0-9a-f]+$"))
    strings = F.transform(others, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), unlike_text(m["found"]).alias("test")))
    return found.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"), F.filter(strings, lambda s: s["test"].isNotNull()).alias("strings"))


def _class(test: Column) -> Column:
    """Strings are judged among those of a similar length in the same encoding."""
    return F.concat_ws(":", test["alphabet"], F.floor(F.log2(test["size"])))


def _evidence(test: Column) -> Column:
    """How unlikely ordinary text is to look this random, as a power of ten in steps (a bound of the normal tail)."""
    z = F.greatest(test["z"], F.lit(0.0))
    return F.floor((z * z / 2 + F.log(F.lit(2.0))) / F.log(F.lit(10.0)) / STEP).cast("int")


def least_evidence(strings: DataFrame, false_share: float) -> dict[str, int]:
    """The evidence from which on strings of each class are reported.

    Follows Benjamini and Hochberg: among the strings reported, at most ``false_share`` are expected
    to be ordinary text.  Only a row for each class reaches the driver; there are about as many
    as lengths in powers of two.
    """
    counts = strings.groupBy(_class(F.col("test")).alias("class"), _evidence(F.col("test")).alias("evidence")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("class")
    stronger = whole.orderBy(F.desc("evidence"))
    enough = F.pow(F.lit(10.0), -STEP * F.col("evidence")) * F.sum("n").over(whole) <= false_share * F.sum("n").over(stronger)
    limits = counts.withColumn("enough", enough).where("enough").groupBy("class").agg(F.min("evidence").alias("least"))
    return {r["class"]: r["least"] for r in limits.collect()}


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Per document: the number of secrets in each fixed format, a digest of their places, and all spans.

    Spans read ``kind:start:end`` in code points, by start and kind, and those of kind ``random``
    are strings of 20 characters or more that only the tests give away.  Kinds are searched
    independently, so one key can have two.  Null texts count as empty; repeated rows stay repeated.
    """
    found = stored(text_secrets(documents), "text-secrets")
    least = least_evidence(found.select(F.explode("strings").alias("s")).select("s.test"), false_share)
    random = F.lit(None).cast(SPANS)
    if least:
        limits = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
        reported = F.filter("strings", lambda s: F.coalesce(_evidence(s["test"]) >= F.element_at(limits, _class(s["test"])), F.lit(False)))
        random = _spans(reported, len(KINDS) - 1)
    every = F.when(F.size(random) > 0, F.array_sort(F.concat("spans", random))).otherwise(F.col("spans"))
    number = lambda at: F.size(F.filter("spans", lambda s: s["kind"] == at)).cast("long")
    return found.select("doc_id", *[number(at).alias(f"n_{kind}") for at, kind in enumerate(KINDS[:-1])],
                        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(every).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    return find_secrets(read_table(spark, folder, "documents"))
