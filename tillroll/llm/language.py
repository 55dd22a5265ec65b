"""Language identification with bit-sliced Bloom filters of letter n-grams.

One filter serves all languages: each slot holds a bit per language, so a look
up returns at once every language that contains an n-gram.  A document gets,
for each language, the count of its n-grams with that language's bit.  Slots
that are taken by chance raise these counts in proportion to how full the
filter is for the language, which is subtracted before the highest one wins.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import slices, stored

NGRAM = 4
HASHES = 3
SLOTS = 1 << 21
# Labelled documents for each language that the filters are fitted on, about.
FIT_DOCS = 4000
# An n-gram belongs to a language if this share of its documents contain it,
# and no less than a fifth of the share in the language where it is commonest.
LEAST_SHARE = 0.02
LEAST_OF_TOP = 0.2
UNDETERMINED = "und"
CHUNK_CHARS = 500_000
# Characters whose n-grams a Python worker holds at once, if no single text or part
# is longer; each takes about a hundred bytes there.
HELD_CHARS = 125_000


class Filters(NamedTuple):
    languages: list[str]
    slots: np.ndarray       # SLOTS rows of bytes; a bit for each language


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is none."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            table[code] = ord(char.lower()[0])
    return table


def ngram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every n-gram of letters and single word gaps."""
    marked = [" " + t + " " for t in texts]
    codes = letters()[np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in marked])
    single = np.ones(len(codes), bool)
    single[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
    codes, owner = codes[single].astype(np.uint64), owner[single]
    n = max(0, len(codes) - NGRAM + 1)
    found = np.zeros(n, np.uint64)
    for i in range(NGRAM):
        found = (found ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    inside = owner[:n] == owner[NGRAM - 1:] if n else np.empty(0, bool)
    return found[inside], owner[:n][inside]


def places(hashes: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram."""
    step = (hashes >> np.uint64(40)) | np.uint64(1)
    return [((hashes + np.uint64(i) * step) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(HASHES)]


def fit_sample(labelled: DataFrame, key: str, fit_docs: int) -> DataFrame:
    """About ``fit_docs`` documents of each language, chosen by a hash of the
    key; all of them where there are fewer."""
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    return labelled.join(F.broadcast(counts.select("lang", (fit_docs / F.col("n")).alias("rate"))), "lang").where(
        draw < F.col("rate")).select("lang", "text")


def fit(labelled: DataFrame, key: str = "doc_id", fit_docs: int = FIT_DOCS) -> Filters:
    """Learn filters from ``text`` and ``lang``; rows with a null are skipped.

    What reaches Spark's driver is bounded: an n-gram counts from a share of
    documents on, so each language has at most as many as an average document
    has n-grams, divided by that share.
    """
    sample = stored(fit_sample(labelled.where("text is not null and lang is not null"), key, fit_docs), "language-fit")
    docs = {r.lang: r.n for r in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(docs)
    slots = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)

    def contained(batches):
        for batch in slices(batches, "text", HELD_CHARS):
            names = np.array(batch.column("lang").to_pylist(), object)
            hashes, owner = ngram_hashes(batch.column("text").to_pylist())
            once = pd.DataFrame({"lang": names[owner], "ngram": hashes.view(np.int64), "doc": owner}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(once.groupby(["lang", "ngram"]).size().reset_index(name="n"),
                                             preserve_index=False)

    counts = sample.mapInArrow(contained, "lang string, ngram bigint, n bigint").groupBy("lang", "ngram").agg(
        F.sum("n").alias("n"))
    share = F.col("n") / F.create_map(*[x for k, n in docs.items() for x in (F.lit(k), F.lit(n))])[F.col("lang")] \
        if docs else F.lit(0.0)
    shares = counts.select("ngram", "lang", share.alias("share")).where(F.col("share") >= LEAST_SHARE)
    members = (shares.groupBy("ngram").agg(F.max("share").alias("top"), F.collect_list(F.struct("lang", "share")).alias("l"))
               .select("ngram", F.transform(F.filter("l", lambda x: x.share >= LEAST_OF_TOP * F.col("top")),
                                            lambda x: x.lang).alias("langs")).toPandas())
    pairs = members.explode("langs")
    number = pairs["langs"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    for at in places(pairs["ngram"].to_numpy(np.int64).view(np.uint64)):
        np.bitwise_or.at(slots, (at, number // 8), (1 << number % 8).astype(np.uint8))
    return Filters(languages, slots)


def count_languages(filters: Filters, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of each text, and how many of them each language contains."""
    width, totals = filters.slots.shape[1], np.zeros(len(texts), np.int64)
    counts = np.zeros((len(texts), 8 * width), np.int64)
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    hashes, owner = ngram_hashes(texts)
    found = np.full((len(hashes), width), 255, np.uint8)
    for at in places(hashes):
        found &= filters.slots[at]
    totals += np.bincount(owner, minlength=len(texts))
    for i in range(width):
        # How often each byte occurs in a text tells the count of each bit.
        seen = np.bincount(owner * 256 + found[:, i], minlength=len(texts) * 256).reshape(-1, 256)
        counts[:, 8 * i:8 * i + 8] = seen @ bits
    return totals, counts[:, :len(filters.languages)]


def decide(filters: Filters, by_chance: np.ndarray, texts: list[str | None]) -> pd.DataFrame:
    """The likeliest language of each text, and the share of its n-grams that
    this language contains."""
    # Long texts are cut, and the counts of their parts added up.
    parts = [(i, t[a:a + CHUNK_CHARS]) for i, t in enumerate(texts) if t for a in range(0, len(t), CHUNK_CHARS)]
    totals = np.zeros(len(texts), np.int64)
    counts = np.zeros((len(texts), len(filters.languages)), np.int64)
    first = 0
    while first < len(parts):
        last, chars = first, 0
        while last < len(parts) and (last == first or chars + len(parts[last][1]) <= HELD_CHARS):
            chars += len(parts[last][1])
            last += 1
        n, c = count_languages(filters, [t for _, t in parts[first:last]])
        np.add.at(totals, [i for i, _ in parts[first:last]], n)
        np.add.at(counts, [i for i, _ in parts[first:last]], c)
        first = last
    lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
    if not filters.languages:
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
    share = (counts / np.maximum(totals, 1)[:, None] - by_chance) / (1 - by_chance)
    best = share.argmax(axis=1)
    return pd.DataFrame({
        "lang_pred": np.where(lettered, np.array(filters.languages, object)[best], UNDETERMINED),
        "score": np.where(lettered, np.clip(share[np.arange(len(texts)), best], 0, 1), 0.0)})


def predict(docs: DataFrame, filters: Filters, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each text.

    Texts without letters, empty and null ones are ``und`` with score 0.  Of
    languages with equal counts the first by name wins.  The filters have a
    fixed size whatever they were fitted on, and are broadcast.
    """
    full = np.array([np.mean((filters.slots[:, i // 8] >> i % 8) & 1) for i in range(len(filters.languages))])
    sent = docs.sparkSession.sparkContext.broadcast((filters, full ** HASHES))

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return decide(*sent.value, texts.tolist())

    # Spark would evaluate it once more, in further workers, for a filter on the result.
    return language.asNondeterministic()(F.col(text).cast("string"))


def keep_language(docs: DataFrame, filters: Filters, least_score: float = 0.2) -> DataFrame:
    """The documents with a recognised language, which becomes their ``lang``.

    Filters that were fitted without any label know no language.  Then all
    documents that hold letters are kept as they are.
    """
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", predict(docs, filters))
    return (found.where((F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= least_score))
            .withColumn("lang", F.col("_language.lang_pred")).select(docs.columns))
