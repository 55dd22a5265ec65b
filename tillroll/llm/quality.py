"""Quality rules: text statistics, and lines that many documents of a host share.

A line that many of a host's documents carry, or a large share of them, is
boilerplate.  It is removed from all of them but the first, and a document that
loses most of its text this way, or is too short without it, is rejected.  Everything here is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.llm.tables import stored, without

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50


def with_name(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def lines_of(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def n_repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    Windows are sorted by hash, so equal ones stand side by side; their
    positions, sorted again, give the covered words without counting any twice.
    """
    def windows(hashes):
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda h, i: F.struct(
            F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("at")))

    def repeated(found):
        same = lambda w, i: w.hash == F.get(found, i)["hash"]
        return F.sort_array(F.transform(
            F.filter(found, lambda w, i: F.coalesce(same(w, i - 1), F.lit(False))
                     | F.coalesce(same(w, i + 1), F.lit(False))), lambda w: w["at"]))

    def covered(at):
        return F.when(F.size(at) == 0, 0).otherwise(F.aggregate(
            F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return with_name(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: with_name(
        F.sort_array(windows(hashes)), lambda found: with_name(repeated(found), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` with counts of the whole text and the base verdict.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, markup
    and bullet characters; ``n_dup_lines``, lines equal to an earlier one;
    ``n_repeat_words``.  ``base_failed`` is true below 50 words, or if more than
    half of them lie in repeated windows.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", with_name(words_of(F.col("text")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            n_repeat_words(words).cast("long").alias("n_repeat_words"))).alias("w"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACES.rstrip("+")))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        with_name(lines_of(F.col("text")), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long").alias("n_dup_lines"))
    return found.select("doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def line_key(host: Column, line: Column) -> Column:
    """Hash of a host's line in lower case, with digits alike and single spaces."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]", "0"), SPACES, " ")
    return F.xxhash64(host, F.trim(plain))


def boilerplate_lines(docs: DataFrame, host: str = "source", least_docs: int = 20,
                      share: float = 0.05, few_docs: int = 5) -> DataFrame:
    """Lines above the limits: ``line``, their key, and ``first_doc``.

    A line is above them if more than ``least_docs`` documents of its host hold
    it, however large the host is.  On small hosts more than ``share`` of the
    documents suffice, if they are more than ``few_docs``.  Documents with equal
    texts count as one, so that copies of an article don't make boilerplate of it.
    """
    texts = docs.where("text is not null").select(
        "doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("copy"), "text")
    hosts = texts.groupBy("host", "copy").agg(F.lit(1)).groupBy("host").agg(F.count("*").alias("host_docs"))
    lines = texts.select("doc_id", "host", "copy", F.explode(F.array_distinct(F.transform(
        lines_of(F.col("text")), lambda line: line_key(F.col("host"), line)))).alias("line"))
    counted = (lines.groupBy("host", "line", "copy").agg(F.min("doc_id").alias("first_doc"))
               .groupBy("host", "line").agg(F.count("*").alias("n_docs"), F.min("first_doc").alias("first_doc"))
               .where(F.col("n_docs") > min(least_docs, few_docs)))
    return (counted.join(hosts, counted["host"].eqNullSafe(hosts["host"]))
            .where((F.col("n_docs") > least_docs) | (F.col("n_docs") > few_docs)
                   & (F.col("n_docs") > share * F.col("host_docs"))).select("line", "first_doc"))


def removed_lines(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """Documents that lose lines: ``doc_id``, the keys of these ``lines``,
    ``removed_words``, the words in them, and ``removed_share``, the part of the
    characters in all lines that they hold.

    The first document with a line keeps it, so no text disappears from the
    corpus altogether.
    """
    frequent = stored(boilerplate_lines(docs, host, **limits), "boilerplate-lines")
    held = docs.select("doc_id", F.explode(F.transform(lines_of(F.col("text")), lambda line: F.struct(
        line_key(F.col(host), line).alias("line"), F.length(line).alias("chars"),
        F.size(words_of(line)).alias("words")))).alias("l")).select("doc_id", "l.*")
    lost = (join_dimension(held, frequent, "line").where("doc_id != first_doc")
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines"), F.sum("chars").alias("lost_chars"),
                                F.sum("words").alias("removed_words")))
    total = F.aggregate(lines_of(F.col("text")), F.lit(0), lambda n, line: n + F.length(line))
    return lost.join(docs.select("doc_id", total.alias("all_chars")), "doc_id").select(
        "doc_id", "lines", "removed_words", (F.col("lost_chars") / F.col("all_chars")).alias("removed_share"))


def quality_report(docs: DataFrame, host: str = "source", depleted: float = 0.7, **limits) -> DataFrame:
    """One row per document: its statistics, the lines to remove, and ``kept``.

    ``kept`` is false for documents that fail the base rules, that lose at least
    the share ``depleted`` of their text with the lines above the limits, or that
    have fewer than 50 words without them.  Nulls in the host column form one
    host.  ``doc_id`` must be unique.
    """
    removed = removed_lines(docs, host, **limits)
    return text_statistics(docs).join(removed, "doc_id", "left").withColumn(
        "removed_share", F.coalesce("removed_share", F.lit(0.0))).withColumn(
        "removed_words", F.coalesce("removed_words", F.lit(0))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("removed_share") < depleted)
        & (F.col("n_words") - F.col("removed_words") >= LEAST_WORDS))


def apply_quality_rules(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that are kept, without the lines above the limits.

    All columns stay; ``n_chars``, if there is one, follows the new text.
    """
    report = stored(quality_report(docs, host, **limits).select("doc_id", "kept", "lines"), "quality-report")
    changed = report.where("kept and lines is not null").select("doc_id", F.col("lines").alias("_lines"))
    held = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(
        line.rlike(WORD) & F.array_contains("_lines", line_key(F.col(host), line)), F.lit(False)))
    kept = join_dimension(without(docs, report.where("not kept")), changed, "doc_id", "left").withColumn(
        "text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(held, "\n")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(length))
    return kept.select(docs.columns)
