"""Token ids of documents as ORC files.

ORC keeps integers run-length encoded in stripes, with an index of row groups
and, here, a Bloom filter on the document ids.  Readers take stripes in
parallel, and a look-up by id skips the stripes and row groups without it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.encoding import encoder
from tillroll.llm.tables import gathered, over_all, running, running_fields, short_batches, slices

ORC_OPTIONS = {"compression": "zstd", "orc.stripe.size": str(64 << 20), "orc.row.index.stride": "10000",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}
# Text bytes encoded at once: the more, the fewer words are looked up twice.
ENCODED_BYTES = 4_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode ``text`` and write ``doc_id`` and ``ids`` in ascending order of
    ``doc_id``, over all files.  Every document ends with the end id; a null
    or empty text has nothing else."""
    def encode(batches):
        for batch in slices(gathered(batches, "text", ENCODED_BYTES), "text", ENCODED_BYTES):
            ids, counts = encoder(tokenizer_file).encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(counts)],
                                             names=["doc_id", "ids", "n_tokens"])

    short_batches(docs.sparkSession)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.LongType()), *running_fields(["n_tokens"])])
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: running(encode(batches), ["n_tokens"]), schema)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``start``, the ids of all documents before it;
    with ``doc_ids`` only these documents, by way of the files' indexes."""
    rows = spark.read.orc(path)
    placed = over_all(rows, ["n_tokens"]).select("doc_id", "ids", F.col("n_tokens_before").alias("start"))
    return placed if doc_ids is None else placed.where(F.col("doc_id").isin(list(doc_ids)))


def digest(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as
    little-endian unsigned 32-bit integers, to compare copies of token files."""
    def sums(batches):
        for batch in batches:
            lists = batch.column("ids")
            ids, edges = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(edges).astype(np.int64)),
                 pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(sums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
