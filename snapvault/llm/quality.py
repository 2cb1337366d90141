"""Quality rules for documents: word and line statistics, and lines repeated across documents.

A line that many different documents of one source share is boilerplate: it is removed, and
a document of which little is left is rejected.  Everything here is a column expression or
a join; no Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.llm.storage import stored
from snapvault.session import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Characters from which on a line is too long to stand in several documents by chance.
LONG_LINE = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand in a window of words that occurs at least twice in the text."""

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("sum"))
        step = lambda a, at: F.struct(at.alias("last"), (a["sum"] + F.least(F.lit(window), at - a["last"])).alias("sum"))
        return F.aggregate(starts, zero, step, lambda a: a["sum"])

    def twice(sorted_windows: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(sorted_windows, at)["hash"] == x["hash"], F.lit(False))
        found = F.filter(sorted_windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return covered(F.sort_array(F.transform(found, lambda x: x["at"])))

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - window),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        ordered = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(ordered(h), twice)).otherwise(0)
        return F.when(F.size(w) > window, let(hashes, some)).otherwise(0)

    return let(words, count).cast("long")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))))


def _line_mark(line: Column) -> Column:
    """The smallest hash of two words in a row: lines that differ in a word mostly share it, different lines hardly ever."""
    pairs = lambda w: F.array_min(F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 2, F.lit(0))),
                                              lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))
    return let(words_of(F.lower(line)), pairs)


def _source_key() -> Column:
    return F.xxhash64("source", F.col("source").isNull())


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per document: the statistics, keys of its source and text, and its distinct lines with their size.

    Where a line stands more than once, ``repeated_lines`` lists all lines.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, SPACE) != "")
    measured = documents.select(
        "doc_id", _source_key().alias("source_key"), F.xxhash64(text).alias("text_key"),
        F.length(without(text, SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        let(lines, lambda found: F.struct(
            F.transform(found, lambda line: F.xxhash64(line)).alias("exact"),
            F.transform(found, lambda line: F.struct(
                _line_key(line).alias("line"), F.length(without(line, SPACE)).alias("chars"), _line_mark(line).alias("mark"))).alias("all"),
        )).alias("lines"),
    )
    n_words, repeated = F.col("words.n"), F.col("words.repeated")
    measured = measured.withColumn("distinct", F.array_distinct("lines.all"))
    return measured.select(
        "doc_id", "source_key", "text_key", n_words.alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines.exact") - F.size(F.array_distinct("lines.exact"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        ((n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)).alias("base_failed"),
        F.col("distinct").alias("lines"),
        F.when(F.size("distinct") < F.size("lines.all"), F.transform("lines.all", lambda x: F.struct(x["line"].alias("line"), x["chars"].alias("chars")))).alias("repeated_lines"),
    )


def shared_lines(statistics: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """``source_key``, ``line`` and ``mark`` of lines that many different texts of a source hold.

    Short lines repeat by chance, the more so the larger the source, and need ``min_share`` of its documents too.
    """
    by_text = statistics.select("source_key", "text_key", F.explode("lines").alias("x")).groupBy(
        "source_key", "x.line", "x.mark", "text_key").agg(F.max("x.chars").alias("chars"))
    counted = by_text.groupBy("source_key", "line", "mark").agg(F.count("*").alias("texts"), F.max("chars").alias("chars")).where(F.col("texts") >= min_documents)
    sources = statistics.groupBy("source_key").agg(F.count("*").alias("documents"))
    return counted.join(sources, "source_key").where(
        (F.col("chars") >= LONG_LINE) | (F.col("texts") >= min_share * F.col("documents"))
    ).select("source_key", "line", "mark")


def texts_with_shared_lines(statistics: DataFrame, shared: DataFrame) -> DataFrame:
    """Per text: its ``shared`` lines, and a ``context`` that stands for what it says besides them.

    The context is the smallest mark among the text's own lines, and null if it has none.  An
    edited copy of a shared line mostly has that line's mark and is no line of its own.
    """
    lines = statistics.select("source_key", "text_key", F.explode("lines").alias("x")).select("source_key", "text_key", "x.*")
    marks = shared.select("source_key", "mark").distinct().withColumn("known", F.lit(True))
    return (
        lines.join(shared.select("source_key", "line", F.lit(True).alias("is_shared")), ["source_key", "line"], "left")
        .join(marks, ["source_key", "mark"], "left")
        .groupBy("source_key", "text_key")
        .agg(F.min(F.when(F.col("known").isNull(), F.col("mark"))).alias("context"),
             F.collect_set(F.when(F.col("is_shared"), F.struct("line", "chars"))).alias("shared"))
        .where(F.size("shared") > 0)
    )


def frequent_lines(texts: DataFrame) -> DataFrame:
    """``source_key`` and ``line`` of the shared lines that stand in different contexts.

    Near copies of one text share their lines too, but also what else they say; so at least
    half of a line's texts must differ in their context.
    """
    by_context = texts.select("source_key", "context", F.explode("shared.line").alias("line")).groupBy(
        "source_key", "line", "context").agg(F.count("*").alias("texts"))
    counted = by_context.groupBy("source_key", "line").agg(F.sum("texts").alias("texts"), F.count("context").alias("contexts"))
    return counted.where(2 * F.col("contexts") >= F.col("texts")).select("source_key", "line")


def judge_quality(documents: DataFrame, min_documents: int = 10, min_share: float = 0.01, min_left: float = 0.3) -> DataFrame:
    """Statistics and verdict of every document, with the keys of lines removed from it.

    A line is removed from a source where at least ``min_documents`` different documents hold it,
    and a line of less than :data:`LONG_LINE` characters only if ``min_share`` of all its documents do.
    A document is kept if it passes the basic rules (50 words, at most half of them in repeated
    three-word windows) and keeps at least ``min_left`` of its characters.  Null texts count as empty and fail; documents with a null
    source form one source of their own; repeated rows stay repeated.
    """
    statistics = stored(text_statistics(documents), "quality-statistics")
    shared = stored(shared_lines(statistics, min_documents, min_share), "shared-lines")
    texts = stored(texts_with_shared_lines(statistics, shared), "texts-with-shared-lines")
    frequent = stored(frequent_lines(texts), "frequent-lines")
    removed = (
        texts.select("source_key", "text_key", F.explode("shared").alias("x"))
        .select("source_key", "text_key", "x.line", "x.chars")
        .join(frequent, ["source_key", "line"])
        .groupBy("source_key", "text_key")
        .agg(F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines"))
    )
    again = F.aggregate(F.filter("repeated_lines", lambda x: F.array_contains("removed_lines", x["line"])), F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    left = F.col("word_chars") - F.coalesce(again, "removed_chars", F.lit(0))
    return statistics.drop("lines").join(removed, ["source_key", "text_key"], "left").withColumn(
        "kept", ~F.col("base_failed") & (left >= min_left * F.col("word_chars"))
    ).drop("repeated_lines")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, and without the lines their source repeats."""
    judged = judge_quality(documents).where(~F.col("kept") | F.col("removed_lines").isNotNull())
    changes = judged.groupBy("source_key", "text_key").agg(
        F.first("kept").alias("kept"), F.first("removed_lines").alias("removed_lines")
    )
    keyed = documents.select(
        F.struct("*").alias("document"), _source_key().alias("source_key"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
    )
    found = keyed.join(changes, ["source_key", "text_key"], "left").where(F.coalesce("kept", F.lit(True)))
    rest = F.array_join(F.filter(F.split("document.text", "\n"),
                                 lambda line: ~F.array_contains("removed_lines", _line_key(line))), "\n")
    text = F.when(F.col("removed_lines").isNull(), F.col("document.text")).otherwise(rest)
    out = found.withColumn("document", F.col("document").withField("text", text))
    if "n_chars" in documents.columns:
        out = out.withColumn("document", F.col("document").withField("n_chars", F.length("document.text").cast("long")))
    return out.select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every row of ``documents``."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
