"""Packing of documents into training sequences with a controlled mixture.

Every source has a queue of its documents' tokens.  The queues take turns by
deficit round robin: each earns credit by its target share and hands over a
chunk of tokens whenever its credit covers one; what it is owed is carried on
to the next sequences.  The turn of any chunk follows from the shares alone, so
tasks place their documents independently of each other, and no queue passes
through a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.llm.encoding import encoder
from tillroll.llm.tables import prefix_scan, slices, stored

SEQUENCE_TOKENS = 2048
CHUNK_TOKENS = 128
SHARES = 1 << 40


class Rotation:
    """Order in which queues hand over their chunks.

    Queues of the same weight and number of whole chunks form a kind and are
    counted together.  Kinds stay few however many queues there are: a kind of
    n chunks needs n chunks of the corpus.
    """

    def __init__(self, tokens: list[int], weights: list[int], chunk: int, members: list[int] | None = None):
        self.chunk, self.weights = chunk, np.array(weights, np.int64)
        self.full = np.array(tokens, np.int64) // chunk
        self.members = np.array(members or [1] * len(tokens), np.int64)

    def turn(self, kind: np.ndarray, k: np.ndarray, member: np.ndarray | int = 0) -> np.ndarray:
        """How many chunks come before the ``k``-th of a kind's ``member``.

        A queue's k-th chunk falls due when it has earned k + 1/2 chunks, at
        time (2k + 1) / weight; of those due at once the first queue goes first.
        """
        own, odd, before = self.weights[kind], 2 * k + 1, np.zeros(len(kind), np.int64) + member
        for other, (weight, full, n) in enumerate(zip(self.weights.tolist(), self.full.tolist(), self.members.tolist())):
            # odd * weight / (2 * own), in two steps as the product may not fit into 64 bits.
            high, rest = np.divmod(odd * (weight >> 16), 2 * own)
            due = (np.minimum(high, full) << 16) + (
                (rest << 16) + odd * (weight & 0xFFFF) + own - (other >= kind)) // (2 * own)
            before += n * np.minimum(due, full)
        return before

    def pieces(self, kind: np.ndarray, member: np.ndarray, rest_at: np.ndarray, start: np.ndarray, length: np.ndarray,
               sequence: int):
        """Cut documents that lie at ``start`` in their queues, whose incomplete
        last chunks lie at ``rest_at``.  Returns for each piece the document's
        place in the arrays, the piece's start in the document, its length and
        its position in the row of all sequences."""
        first, last = start // self.chunk, (start + length - 1) // self.chunk
        counts = last - first + 1
        doc = np.repeat(np.arange(len(start)), counts)
        k = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.maximum(k * self.chunk, start[doc])
        end = np.minimum((k + 1) * self.chunk, (start + length)[doc])
        whole = k < self.full[kind[doc]]
        at = np.where(whole, 0, rest_at[doc])
        at[whole] = self.turn(kind[doc][whole], k[whole], member[doc][whole]) * self.chunk
        at += begin - k * self.chunk
        # Chunks fit into sequences, but the incomplete ones may run over an end.
        over = at // sequence != (at + end - begin - 1) // sequence
        cut = begin[over] + sequence - at[over] % sequence
        doc, at = np.append(doc, doc[over]), np.append(at, at[over] + cut - begin[over])
        begin, end = np.append(begin, cut), np.append(np.where(over, 0, end), end[over])
        end[np.flatnonzero(over)] = cut
        order = np.lexsort((begin, doc))
        doc, at, begin, end = doc[order], at[order], begin[order], end[order]
        # Neighbours in a document that are neighbours in a sequence stay together.
        fresh = np.ones(len(doc), bool)
        fresh[1:] = ((doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + (end - begin)[:-1]) | (at[1:] % sequence == 0))
        head = np.flatnonzero(fresh)
        tail = np.append(head[1:], len(doc))[: len(head)] - 1
        return doc[head], begin[head] - start[doc[head]], end[tail] - begin[head], at[head]


def encode_queues(docs: DataFrame, tokenizer_file: str, source: str) -> DataFrame:
    """Store each document's ids with its source and the number of ids that
    the same source has before it in the partition."""
    def encode(batches):
        part, before = TaskContext.get().partitionId(), {}
        for batch in slices(batches, "text"):
            ids, counts = encoder(tokenizer_file).encode(batch.column("text"))
            ends, data = np.cumsum(counts), ids.astype("<u4").tobytes()
            starts = []
            for name, n in zip(batch.column("source").to_pylist(), counts.tolist()):
                starts.append(before.get(name, 0))
                before[name] = starts[-1] + n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"),
                 pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), counts.tolist())], pa.binary()),
                 pa.array(counts), pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(starts, pa.int64())],
                names=["doc_id", "source", "ids", "n_tokens", "part", "before"])

    return stored(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(source).cast("string"), F.lit(""))
                              .alias("source"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, source string, ids binary, n_tokens bigint, part int, before bigint"), "token-queues")


def queues(sources: DataFrame, targets: Mapping[str, float], chunk: int) -> tuple[DataFrame, Rotation]:
    """Place of every source's queue (``source``, ``kind``, ``member``,
    ``rest_at``) and their rotation, from the ``tokens`` of each ``source``."""
    named = sources.sparkSession.createDataFrame(
        [(name, float(share)) for name, share in targets.items()], "source string, share double")
    sized = join_dimension(sources, named, "source", "left").withColumn("full", F.floor(F.col("tokens") / chunk))
    whole, unnamed = sized.agg(F.sum("full"), F.sum(F.when(F.col("share").isNull(), F.col("full")))).first()
    left = max(0.0, 1 - sum(targets.values()))
    share = F.coalesce("share", F.col("full") * (left / (unnamed or 1)))
    sized = sized.select("source", "full", (F.col("tokens") % chunk).alias("rest"), F.lit(1).alias("queues"),
                         F.greatest(F.lit(1), F.round(share * SHARES).cast("long")).alias("weight"))
    order = (F.desc("weight"), F.desc("full"), "source")
    # Incomplete last chunks come after all others, one after the other.
    placed = prefix_scan(sized.repartitionByRange(*order).sortWithinPartitions(*order), ["queues", "rest"], "queue-order")
    kinds = placed.groupBy("weight", "full").agg(F.count("*").alias("n"), F.min("queues_before").alias("first")).orderBy(
        "first").collect()
    numbers = sources.sparkSession.createDataFrame(
        [(k.weight, k.full, k.first, i) for i, k in enumerate(kinds)], "weight long, full long, first long, kind long")
    return placed.join(F.broadcast(numbers), ["weight", "full"]).select(
        "source", "kind", (F.col("queues_before") - F.col("first")).alias("member"),
        (F.col("rest_before") + (whole or 0) * chunk).alias("rest_at")), Rotation(
        [k.full * chunk for k in kinds], [k.weight for k in kinds], chunk, [k.n for k in kinds])


def pack(docs: DataFrame, tokenizer_file: str, source: str = "source", targets: Mapping[str, float] | None = None,
         sequence: int = SEQUENCE_TOKENS, chunk: int = CHUNK_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``sequence`` tokens.

    ``targets`` gives the wanted share of tokens by source; by default each has
    its share in the corpus, so that all queues end together.  Sources that it
    doesn't name divide what it leaves in the same way.  A queue that ends early
    leaves its turns to the others.  ``chunk`` must divide ``sequence``;
    a source is never further from its target than a chunk.

    Returns a row per piece: ``doc_id``; ``start`` in the document's ids;
    ``length``; ``ids`` as little-endian unsigned 32-bit integers;
    ``doc_tokens``; ``sequence_id`` and ``offset``.  Only the last sequence can
    be shorter.  An empty or null text consists of the end id.  Null sources
    and empty ones are one source.
    """
    if sequence % chunk:
        raise ValueError("chunk must divide sequence")
    rows = encode_queues(docs, tokenizer_file, source)
    runs = stored(rows.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens")), "queue-runs")
    places, rotation = queues(runs.groupBy("source").agg(F.sum("tokens").alias("tokens")), targets or {}, chunk)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = runs.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).drop("tokens").join(places, "source")
    placed = join_dimension(rows, stored(bases, "queue-bases"), ["source", "part"]).select(
        "doc_id", "ids", "n_tokens", "kind", "member", "rest_at", (F.col("base") + F.col("before")).alias("at"))

    def cut(batches):
        for batch in slices(batches, "ids"):
            kind, member, rest_at, at, n = (
                batch.column(c).to_numpy() for c in ("kind", "member", "rest_at", "at", "n_tokens"))
            doc, start, length, position = rotation.pieces(kind, member, rest_at, at, n, sequence)
            ids = batch.column("ids").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array([ids[d][4 * s:4 * (s + m)] for d, s, m in zip(doc.tolist(), start.tolist(), length.tolist())],
                          pa.binary()),
                 pa.array(n[doc]), pa.array(position // sequence), pa.array(position % sequence)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint")
