"""Spelling variants: words of a corpus that differ by one letter.

A search holds a sorted list of words against each of its words.  Neighbours in
the list share the letters up to their longest common prefix, so a row of the
edit matrix is worked out once for all words of a range that begins alike, and
only in the three cells around the diagonal that can stay within one edit.  A
range whose common beginning is already more than one edit away is skipped.

One edit leaves a half of a word as it is.  Words are therefore searched in
groups of the same first or the same last letters, which tasks share out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.llm.tables import release_memory, stored

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Larger groups are divided by the place of the edit, which leaves two letters
# of a word open and so bounds a group by the alphabet.
GROUP_WORDS = 20_000
CHUNK_LETTERS = 400_000     # in the letter matrix of groups that are searched together
QUERY_WORDS = 4_000         # searched at once


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, a row for each run of Latin letters in ``text``,
    with A-Z in lower case.  A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LATIN_WORD), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.length("word")
    return runs.select("doc_id", F.when(ascii_only, F.lower("word")).otherwise(
        F.translate("word", CAPITALS, SMALL)).alias("word"))


def one_edit_pairs(words: list[str], groups: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ordered pairs within a group that are exactly one inserted,
    deleted or replaced letter apart.

    ``words`` are sorted by group and code points, and distinct in a group; all
    words of a group begin with the same ``shared`` letters.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), lengths.max() + 2), np.uint32)    # 0 follows the last letter
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    common = np.append(-1, np.where(groups[1:] == groups[:-1], (letters[1:] != letters[:-1]).argmax(axis=1), -1))
    found = [search(np.arange(i, min(i + QUERY_WORDS, len(words))), letters, lengths, common, shared)
             for i in range(0, len(words), QUERY_WORDS)]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def search(query: np.ndarray, letters: np.ndarray, lengths: np.ndarray, common: np.ndarray,
           shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Hold the sorted list against the words at ``query``.

    ``begin`` and ``end`` bound a range of words that agree in ``depth`` letters;
    ``left``, ``mid`` and ``right`` are the edits between these letters and the
    query's first ``depth`` - 1, ``depth`` and ``depth`` + 1.
    """
    edges = np.append(np.flatnonzero(common < shared), len(lengths))
    at = np.searchsorted(edges, query, side="right") - 1
    begin, end = edges[at], edges[at + 1]
    left, mid, right = (np.full(len(query), edits, np.int8) for edits in (1 if shared else 2, 0, 1))
    results = []
    for depth in range(shared, letters.shape[1] - 2):
        if not len(query):
            break
        # Each range falls apart by the next letter.
        edges = np.append(np.flatnonzero(common <= depth), len(lengths))
        first = np.searchsorted(edges, begin)
        counts = np.searchsorted(edges, end) - first
        above = np.repeat(np.arange(len(query)), counts)
        part = first[above] + np.arange(len(above)) - np.repeat(np.cumsum(counts) - counts, counts)
        letter = letters[edges[part], depth]
        above, part, letter = (x[letter != 0] for x in (above, part, letter))
        begin, end, query = edges[part], edges[part + 1], query[above]
        l, m, r = left[above], mid[above], right[above]
        left = np.minimum(l + (letter != letters[query, depth - 1]), m + 1)
        mid = np.minimum(np.minimum(m + (letter != letters[query, depth]), r + 1), left + 1)
        right = np.minimum(r + (letter != letters[query, depth + 1]), mid + 1)
        # A word that ends here is the first of its range.
        longer = lengths[query] - depth - 1
        edits = np.select([longer == -1, longer == 0, longer == 1], [left, mid, right], 2)
        hit = (edits == 1) & (lengths[begin] == depth + 1)
        results.append((query[hit], begin[hit]))
        near = np.minimum(np.minimum(left, mid), right) <= 1
        query, begin, end, left, mid, right = (x[near] for x in (query, begin, end, left, mid, right))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *(r[0] for r in results)]), np.concatenate([none, *(r[1] for r in results)])


def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (``word``, ``near``, ``near_n``) of all groups in a partition, whose
    rows are sorted by group and spelling."""
    def pairs(members: list[tuple], groups: list[int]) -> pa.RecordBatch:
        size, shared, differ, backward, _, spelled, n = zip(*members)
        a, b = one_edit_pairs(list(spelled), np.array(groups), min(shared))
        words = [s[::-1] if back else s for s, back in zip(spelled, backward)]
        # Of two words the shorter one's length counts, and each pair is kept in
        # one group only: where its words differ in the letters before `differ`.
        kept = [(words[i], words[j], n[j]) for i, j in zip(a.tolist(), b.tolist())
                if min(len(words[i]), len(words[j])) == size[i]
                and (not differ[i] or words[i][:differ[i]] != words[j][:differ[i]])]
        word, near, near_n = zip(*kept) if kept else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()),
                                           pa.array(near_n, pa.int64())], names=["word", "near", "near_n"])

    members, groups, longest = [], [], 0
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for number, (_, group) in enumerate(groupby(rows, key=itemgetter(0, 1, 2, 3, 4))):
        group = list(group)
        if len(group) == 1:
            continue
        longest = max(longest, group[0][0] + 1)
        if members and (len(members) + len(group)) * longest > CHUNK_LETTERS:
            yield pairs(members, groups)
            members, groups, longest = [], [], group[0][0] + 1
        members += group
        groups += [number] * len(group)
    if members:
        yield pairs(members, groups)
    release_memory()


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of distinct ``word`` one edit apart, with ``near_n``, the
    ``n`` of the second.

    A pair is looked for among words of the shorter one's length (``size``) and a
    letter more.  Its edit lies behind the first half of these letters or before
    the second, so it is found by one of them.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    rest = F.col("size") - half
    word = F.col("word")

    def group(shared, differ, backward, key):
        return F.struct("size", shared.cast("int").alias("shared"), differ.cast("int").alias("differ"),
                        F.lit(backward).alias("backward"), key.alias("key"),
                        (F.reverse(word) if backward else word).alias("spelled"), "n")

    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).where("size > 0")
    halves = sized.select("word", F.explode(F.array(
        group(half, F.lit(0), False, F.left(word, half)), group(rest, half, True, F.right(word, rest)))).alias("g"))
    names = ["size", "backward", "key"]
    halves = stored(halves.select("word", "g.*").where("size > 1 or not backward"), "half-words")
    large = stored(halves.groupBy(*names).count().where(F.col("count") > GROUP_WORDS).select(*names), "large-groups")
    # In a large group the place of the edit is fixed as well, one after the other.
    place = F.col("place")
    behind = F.when(place < F.col("size") - 1, place + 1).otherwise(0)
    places = F.when(F.col("backward"), F.sequence(F.lit(0), half - 1)).otherwise(F.sequence(half, F.col("size") - 1))
    divided = (join_dimension(halves, large, names)
               .select("word", "n", "size", F.explode(places).alias("place"))
               .select(group(place, behind, False, F.concat(
                   F.left(word, place), F.lit(" "), F.right(word, F.col("size") - 1 - place))).alias("g")).select("g.*"))
    order = ["size", "shared", "differ", "backward", "key"]
    groups = join_dimension(halves.drop("word"), large, names, "left_anti").unionByName(divided).select(*order, "spelled", "n")
    return groups.repartition(*order).sortWithinPartitions(*order, "spelled").mapInArrow(
        search_groups, "word string, near string, near_n bigint")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that begins at it.
    Each pass doubles the steps taken; chains must not run in circles."""
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(found.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        found = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found


def spelling_variants(occurrences: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spellings of the words in ``word``, a row for each occurrence.

    Takes words of at least ``min_letters`` letters that occur at least
    ``min_count`` times.  A word's ``form`` is the most frequent one that is an
    edit away (of equals the first by code point), if it occurs at least
    ``ratio`` times as often.  Returns ``word``; ``n``, its occurrences;
    ``n_near``, how many words are an edit away; ``form`` and ``form_n`` or null;
    and ``root``, the last of its chain of forms, or the word itself.  Null words
    don't count.  ``ratio`` must be above 1, so that chains end.
    """
    words = stored(occurrences.groupBy("word").agg(F.count("*").alias("n"))
                   .where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("form"),
        F.max("near_n").alias("form_n"))
    clear = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n")), "word-forms")
    return found.join(roots(found.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
