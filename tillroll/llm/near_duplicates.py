"""Near duplicates by b-bit MinHash.

Texts are sets of word shingles.  Of each set's minima under many hash
functions, bands of whole values find candidates, and a few bits of each,
packed into a few numbers, estimate how similar two candidates are: equal bits
are counted and those that agree by chance taken off.  Pairs that pass are
confirmed on the full sets.

Groups of copies are never expanded into pairs.  Equal sets form one class from
the start.  Members of a band bucket are first compared with its smallest
member only; after that just those in different components are left to compare.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.llm.components import connected_components
from tillroll.llm.tables import slices, stored, without
from tillroll.llm.words import WHITE_SPACE, split_words

BANDS, ROWS = 32, 6     # misses 1 in 16,000 pairs of similarity 0.8
HASHES = 2 * BANDS * ROWS   # the bands use half of them, the estimate all
LOW_BITS = 2
BY_CHANCE = 2.0 ** -LOW_BITS
# Five standard deviations of the estimate at similarity 0.8.
MARGIN = 0.122
# Sets are broadcast up to so many shingles in all, at 8 bytes each.
BROADCAST_SHINGLES = 4_000_000

ODD = np.random.default_rng(20).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
ADD = np.random.default_rng(21).integers(0, 1 << 32, HASHES, np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and how many it has.  A
    text of fewer than ``width`` words has its whole sequence as one."""
    words = split_words(texts, WHITE_SPACE)
    hashes = pd.util.hash_array(np.array(words.vocabulary.to_pylist(), object), categorize=False)[words.codes]
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    edges = np.append(0, np.cumsum(counts))
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(words.counts)
    at = np.arange(len(owner)) - edges[owner] + (ends - words.counts)[owner]
    found = np.zeros(len(owner), np.uint64)
    for i in range(width):
        inside = at + i < ends[owner]
        found = mixed(found + np.where(inside, hashes[np.where(inside, at + i, 0)] if len(hashes) else 0, np.uint64(i)))
    for a, b in zip(edges, edges[1:]):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], np.bincount(owner[fresh], minlength=len(counts))


def minima(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of minima for every set; sets must not be empty."""
    values, starts = (sets >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
    found, hashed = np.empty((HASHES, len(counts)), np.uint32), np.empty_like(values)
    for i in range(HASHES):
        np.multiply(values, ODD[i], out=hashed)
        np.add(hashed, ADD[i], out=hashed)
        np.minimum.reduceat(hashed, starts, out=found[i])
    return found.T


def low_bits(least: np.ndarray) -> np.ndarray:
    """The bits kept of each minimum.  Those of the minimum itself follow from
    the low bits of its shingle under every hash function, so two small sets
    would agree by chance in all of them or in none; mixing parts them."""
    x = (least ^ (least >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return (x ^ (x >> np.uint32(16))) & np.uint32(2 ** LOW_BITS - 1)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the set, band keys and
    packed low bits.  Texts without words have no digest, bands or bits."""
    def sign(batches):
        for batch in slices(batches, "text"):
            sets, counts = shingle_sets(batch.column("text"), width)
            some = np.flatnonzero(counts)
            digests, bands, bits = ([None] * batch.num_rows for _ in range(3))
            if len(some):
                starts = (np.cumsum(counts) - counts)[some]
                low, high = np.add.reduceat(mixed(sets), starts), np.add.reduceat(mixed(~sets), starts)
                least = minima(sets, counts[some])
                keys = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    keys = mixed(keys + least[:, i:BANDS * ROWS:ROWS].astype(np.uint64) + np.uint64(i << 40))
                shift = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
                packed = (low_bits(least).astype(np.uint64).reshape(len(some), -1, len(shift))
                          << shift).sum(axis=2, dtype=np.uint64)
                for i, d, k, p in zip(some, np.stack([low, high], 1).view(np.int64).tolist(),
                                      keys.view(np.int64).tolist(), packed.view(np.int64).tolist()):
                    digests[i], bands[i], bits[i] = d, k, p
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, longs),
                 pa.array(bands, longs), pa.array(bits, longs)],
                names=["doc_id", "n_shingles", "digest", "bands", "bits"])

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, digest array<bigint>, bands array<bigint>, bits array<bigint>"),
        "minhash-signatures")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets by their packed low bits, less what agrees by
    chance."""
    ones = F.lit(sum(1 << i for i in range(0, 63, LOW_BITS)))
    differ = sum((F.bit_count((a[i].bitwiseXOR(b[i])).bitwiseOR(F.shiftrightunsigned(a[i].bitwiseXOR(b[i]), 1))
                              .bitwiseAND(ones)) for i in range(HASHES * LOW_BITS // 64)), F.lit(0))
    return (1 - differ / HASHES - BY_CHANCE) / (1 - BY_CHANCE)


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``ids``."""
    def collect(batches):
        for batch in slices(batches, "text"):
            sets, counts = shingle_sets(batch.column("text"), width)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), sets.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(join_dimension(texts, stored(ids.select("doc_id").distinct(), "candidate-ids"), "doc_id").mapInArrow(
        collect, "id bigint, shingles array<bigint>"), "candidate-sets")


def overlapping(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets share at least ``percent`` of their union."""
    return F.size(F.array_intersect(a, b)) * (100 + percent) >= percent * (F.size(a) + F.size(b))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    small = (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES
    side = F.broadcast(sets) if small else sets
    for end in ("a", "b"):
        pairs = pairs.join(side.select(F.col("id").alias(end), F.col("shingles").alias(f"{end}_set")), end)
    return pairs.where(overlapping(F.col("a_set"), F.col("b_set"), percent)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by at least
    ``percent`` of their union, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest id of the
    group, and ``kept``, true for that document.  Texts without words, empty and
    null ones are alone.  ``doc_id`` must be unique.
    """
    signed = signatures(docs, width)
    # Only sets that several texts have need a look-up; those texts stay where
    # they are as long as the sets are few, however many copies one has.
    classes = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "shared-sets")
    member = stored(join_dimension(signed.select("doc_id", "n_shingles", "digest"), classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "equal-sets")
    bits = without(signed.where("digest is not null"), member.where("doc_id != first")).select("doc_id", "bits", "bands")
    buckets = bits.select("doc_id", F.explode("bands").alias("band"))

    shared = stored(buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
                    .where("n > 1").select("band", "hub"), "shared-buckets")
    inside = stored(join_dimension(buckets, shared, "band"), "bucket-members")
    near = lambda a, b: estimated_similarity(a, b) >= percent / 100 - MARGIN

    def alike(pairs):
        for end in ("a", "b"):
            pairs = pairs.join(bits.select(F.col("doc_id").alias(end), F.col("bits").alias(f"{end}_bits")), end)
        return stored(pairs.where(near(F.col("a_bits"), F.col("b_bits"))).select("a", "b"), "candidates")

    stars = alike(inside.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct())
    links = stored(confirmed(stars, docs, width, percent), "near-links")
    group = connected_components(links)

    placed = inside.select("band", "doc_id").join(group, F.col("doc_id") == F.col("id"), "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed_buckets = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where(
        "x != y").select("band")
    open_members = stored(placed.join(mixed_buckets, "band"), "open-members")
    # The bits of all texts are large; as long as few have someone to meet, only theirs move.
    open_bits = join_dimension(bits, stored(open_members.select("doc_id").distinct(), "open-ids"), "doc_id")
    crowded = stored(open_members.join(open_bits, "doc_id"), "open-buckets")

    def meeting(a, b, how, condition):
        # A pair may share many buckets; it counts in the first.
        first = F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.band")
        return a.alias("a").join(b.hint("merge").alias("b"), (F.col("a.band") == F.col("b.band")) & near(
            F.col("a.bits"), F.col("b.bits")) & first & condition, how)

    # Full sets are large, so only those that have someone to meet are fetched.
    close = stored(meeting(crowded, crowded, "left_semi", F.col("a.component") != F.col("b.component")), "close-members")
    sets = full_sets(docs, close, width).withColumnRenamed("id", "doc_id")
    close = stored(close.join(sets, "doc_id"), "close-sets")
    # They are compared inside the join: a large group in which most pairs are
    # just too different would otherwise leave its square in candidates.
    across = meeting(close, close, "inner", (F.col("a.component") < F.col("b.component")) & overlapping(
        F.col("a.shingles"), F.col("b.shingles"), percent)).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    group = connected_components(links.unionByName(stored(across, "near-links")))

    found = member.join(group, F.col("first") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id."""
    return without(docs, near_duplicates(docs, width, percent).where("not kept"))
