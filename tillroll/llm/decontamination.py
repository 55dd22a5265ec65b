"""Benchmark decontamination with a distributed positional inverted index.

The index is cut by documents: each row is a segment that holds, for a few
thousand documents, every term with the positions where it occurs.  Searches go
to all segments and need no shuffle, and a segment holds whole documents, so a
phrase is found or ruled out where its postings lie.

Phrases are looked up from their rarest terms: the positions of the rarest one
give the possible starts, and each further list, moved by the term's offset in
the phrase, removes those it doesn't hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import slices, stored, without
from tillroll.llm.words import NOT_ALPHANUMERIC, split_words

INDEX_SCHEMA = ("doc_ids array<bigint>, doc_words array<bigint>, terms array<string>, "
                "term_counts array<bigint>, position_steps array<int>")
MATCH_SCHEMA = "doc_id bigint, item_id string, start bigint, end bigint"

# A reader holds up to 4,096 rows of a row group at once, and a segment takes
# megabytes, so a row group has only a few.
SEGMENT_FILES = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1}

# Phrases that are sent to the segments at once; more are searched in turn.
PHRASES_PER_BLOCK = 200_000


def build_index(docs: DataFrame) -> DataFrame:
    """Store the token postings of ``doc_id`` and ``text`` and return the index.

    Positions count words over a segment's documents, one after the other.
    They are kept as steps from one to the next, which are small and compress
    well.  A null or empty text is indexed as a document without words.
    """
    def index(batches):
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC)
            places = np.argsort(words.codes, kind="stable")
            row = {"doc_ids": batch.column("doc_id").to_pylist(), "doc_words": words.counts,
                   "terms": words.vocabulary,
                   "term_counts": np.bincount(words.codes, minlength=len(words.vocabulary)),
                   "position_steps": np.diff(places, prepend=0).astype(np.int32)}
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(v)], v if isinstance(v, pa.Array) else pa.array(
                    v, None if k == "position_steps" else pa.int64())) for k, v in row.items()],
                names=list(row))

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(index, INDEX_SCHEMA), "token-postings", **SEGMENT_FILES)


class Segment:
    """One row of the index, opened for searching."""

    def __init__(self, row: dict[str, pa.Array]):
        self.doc_ids = row["doc_ids"].to_numpy(zero_copy_only=False)
        self.doc_ends = np.cumsum(row["doc_words"].to_numpy())
        self.terms = row["terms"]
        self.counts = row["term_counts"].to_numpy()
        self.starts = np.cumsum(self.counts) - self.counts
        self.positions = np.cumsum(row["position_steps"].to_numpy(), dtype=np.int64)
        self.size = len(self.positions) + 1
        # Ascending, as terms follow each other and positions ascend in each.
        self.postings = np.repeat(np.arange(len(self.counts)), self.counts) * self.size + self.positions

    def codes(self, vocabulary: pa.Array) -> np.ndarray:
        """Place of each word among the segment's terms, -1 if it has none."""
        found = pc.fill_null(pc.index_in(vocabulary, value_set=self.terms), -1)
        return found.to_numpy(zero_copy_only=False).astype(np.int64)

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of each term, with the place of the term in ``terms``."""
        counts = self.counts[terms]
        owner = np.repeat(np.arange(len(terms)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return owner, self.positions[self.starts[terms][owner] + within]

    def next_position(self, terms: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First position of each term at or after ``at``; past the end if none."""
        place = np.searchsorted(self.postings, terms * self.size + np.clip(at, 0, self.size - 1))
        found = place < self.starts[terms] + self.counts[terms]
        return np.where(found, self.positions[np.minimum(place, self.size - 2)], 4 * self.size)

    def document(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_ends, at, side="right")


class Phrases:
    """Phrases of up to ``width`` words as a matrix of word numbers; -1 fills up."""

    def __init__(self, items: Iterable[tuple[str, list[int]]], vocabulary: list[str], width: int):
        self.items, rows = [], []
        for item, words in items:
            self.items.append(item)
            rows.append(words + [-1] * (width - len(words)))
        self.words = np.array(rows, np.int64).reshape(-1, width)
        self.vocabulary = pa.array(vocabulary, pa.string())

    def rarest_first(self, segment: Segment):
        """For phrases whose words all occur in the segment: their numbers, and
        their terms and the terms' offsets from the rarest to the commonest."""
        codes = np.where(self.words < 0, -2, segment.codes(self.vocabulary)[self.words])
        at = np.flatnonzero((codes != -1).all(axis=1))
        codes = codes[at]
        rarity = np.where(codes < 0, np.iinfo(np.int64).max, segment.counts[codes])
        order = np.argsort(rarity, axis=1, kind="stable")
        return at, np.take_along_axis(codes, order, axis=1), order


def find_phrases(segment: Segment, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence: phrase number, first position and position after it."""
    at, terms, offsets = phrases.rarest_first(segment)
    if not len(at):
        return (np.empty(0, np.int64),) * 3
    which, start = segment.expand(terms[:, 0])
    start = start - offsets[which, 0]
    for k in range(1, terms.shape[1]):
        term, want = terms[which, k], start + offsets[which, k]
        held = (term < 0) | (segment.next_position(np.maximum(term, 0), want) == want)
        which, start = which[held & (start >= 0)], start[held & (start >= 0)]
    length = (phrases.words[at] >= 0).sum(axis=1)
    end = start + length[which]
    inside = (start >= 0) & (end <= len(segment.positions))
    which, start, end = which[inside], start[inside], end[inside]
    whole = segment.document(start) == segment.document(end - 1)
    return at[which[whole]], start[whole], end[whole]


def find_near(segment: Segment, phrases: Phrases, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``span`` words in one document that hold all words of a
    phrase in any order; for each place of its rarest word the first window."""
    at, terms, _ = phrases.rarest_first(segment)
    if not len(at):
        return (np.empty(0, np.int64),) * 3
    which, anchor = segment.expand(terms[:, 0])
    for k in range(1, terms.shape[1]):
        term = terms[which, k]
        near = (term < 0) | (segment.next_position(np.maximum(term, 0), anchor - span + 1) < anchor + span)
        which, anchor = which[near], anchor[near]
    found = np.full(len(which), -1)
    for start in (anchor - back for back in range(span - 1, -1, -1)):
        last = anchor
        for k in range(1, terms.shape[1]):
            term = terms[which, k]
            last = np.maximum(last, np.where(term < 0, 0, segment.next_position(np.maximum(term, 0), start)))
        holds = (start >= 0) & (last < start + span) & (segment.document(start) == segment.document(
            np.minimum(last, segment.size)))
        found = np.where((found < 0) & holds, start, found)
    which, start = which[found >= 0], found[found >= 0]
    return at[which], start, np.minimum(start + span, segment.doc_ends[segment.document(start)])


def merged(phrases: Phrases, segment: Segment, which, start, end) -> pa.RecordBatch:
    """Occurrences as rows; those of an item that overlap or touch within a
    document become one."""
    items = np.array(phrases.items, object)[which] if len(which) else np.empty(0, object)
    number = np.unique(items.astype(str), return_inverse=True)[1] if len(which) else which
    order = np.lexsort((start, number))
    items, number, start, end = items[order], number[order], start[order], end[order]
    doc = segment.document(start)
    # All occurrences of an item have nearly one length, so ends ascend with starts.
    fresh = np.ones(len(start), bool)
    reach = np.maximum.accumulate(number * (2 * segment.size) + end) if len(start) else end
    fresh[1:] = (number[1:] != number[:-1]) | (doc[1:] != doc[:-1]) | (
        number[1:] * (2 * segment.size) + start[1:] > reach[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    base = (segment.doc_ends - np.diff(segment.doc_ends, prepend=0))[doc[first]]
    ends = reach[last] - number[first] * (2 * segment.size) if len(first) else end
    return pa.RecordBatch.from_arrays(
        [pa.array(segment.doc_ids[doc[first]], pa.int64()), pa.array(items[first], pa.string()),
         pa.array(start[first] - base, pa.int64()), pa.array(ends - base, pa.int64())],
        names=["doc_id", "item_id", "start", "end"])


def phrase_blocks(items: DataFrame, width: int, max_phrases: int) -> Iterator[Phrases]:
    """The distinct windows of ``width`` words of each item (``item_id``,
    ``text``), or its whole text if that is shorter, in blocks of bounded size."""
    numbers: dict[str, int] = {}
    block: list[tuple[str, list[int]]] = []
    for item, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split_words(pa.array([text], pa.string()), NOT_ALPHANUMERIC)
        vocabulary = words.vocabulary.to_pylist()
        line = [numbers.setdefault(vocabulary[c], len(numbers)) for c in words.codes]
        windows = {tuple(line[i:i + width]) for i in range(max(1, len(line) - width + 1))} if line else ()
        block += [(item, list(w)) for w in sorted(windows)]
        if len(block) >= max_phrases:
            yield Phrases(block, list(numbers), width)
            numbers, block = {}, []
    if block:
        yield Phrases(block, list(numbers), width)


def search(index: DataFrame, items: DataFrame, width: int = 13, span: int | None = None,
           max_phrases: int = PHRASES_PER_BLOCK) -> DataFrame:
    """Where ``width``-word windows of the items occur in the indexed documents.

    Returns ``doc_id, item_id, start, end`` in words, the end not included.
    With ``span`` the words may stand in any order within that many words;
    otherwise the phrase must match exactly.  Items without words match
    nothing.  The items are sent to the segments in blocks of at most about
    ``max_phrases`` windows, so any number of them can be searched.
    """
    spark, found = index.sparkSession, None
    for phrases in phrase_blocks(items, width, max_phrases):
        sent = spark.sparkContext.broadcast(phrases)

        def match(batches, sent=sent):
            for batch in batches:
                for i in range(batch.num_rows):
                    segment = Segment({n: batch.column(n)[i].values for n in batch.schema.names})
                    if len(segment.positions):
                        near = find_near(segment, sent.value, span) if span else find_phrases(segment, sent.value)
                        yield merged(sent.value, segment, *near)

        part = index.mapInArrow(match, MATCH_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], MATCH_SCHEMA) if found is None else found


def contamination(index: DataFrame, matches: DataFrame, share: float = 0.05) -> DataFrame:
    """One row per indexed document with what its matches cover.

    ``n_words``; ``n_hit``, the words inside any match; ``items``, the matching
    items in string order; ``contaminated`` if the matches cover at least
    ``share`` of the words.  A document without words is never contaminated.
    """
    docs = index.select(F.explode(F.arrays_zip("doc_ids", "doc_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.doc_words").alias("n_words"))
    # Walk the spans by start and add what each reaches beyond those before it.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda a, s: F.struct((a.n + F.greatest(s.end - F.greatest(s.start, a.to), F.lit(0))).alias("n"),
                              F.greatest(a.to, s.end).alias("to")), lambda a: a.n)
    hits = (matches.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                                          F.array_sort(F.collect_set("item_id")).alias("items"))
            .select("doc_id", covered.alias("n_hit"), "items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return docs.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))).alias("contaminated"))


def decontaminate(docs: DataFrame, items: DataFrame, share: float = 0.05) -> DataFrame:
    """The documents that passages of the items don't contaminate."""
    index = build_index(docs)
    return without(docs, contamination(index, search(index, items), share).where("contaminated"))
