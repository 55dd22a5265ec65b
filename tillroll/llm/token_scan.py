"""Token counts of documents in flat token files.

The files are plain rows of ids without any index; a separator ends each
document.  Blocks of a file are searched independently, as arrays.  A document
may begin blocks before the one where it ends; a prefix scan over the blocks'
last separators tells each block where its first document began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import encoder
from tillroll.llm.tables import slices, stored

BLOCK_BYTES = 16 << 20
# Unsigned 16-bit integers hold the ids of vocabularies up to 65,536.
TOKEN_TYPE = "<u2"
TOKEN_BYTES = np.dtype(TOKEN_TYPE).itemsize


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, or of a path on the local machine."""
    if path.startswith("file:/"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_flat_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of all texts as little-endian unsigned 16-bit integers, a
    file per partition, each document followed by ``end_id``.  Returns which
    document is where: ``file``, ``ordinal`` in it, ``doc_id``.

    A file gets its name when it is complete, so an attempt that is cut off
    leaves no part of one under that name.
    """
    def write(batches):
        name = f"tokens-{TaskContext.get().partitionId():06}.bin"
        store, folder = open_path(path)
        store.create_dir(folder, recursive=True)
        draft, n = f"{folder}/_{name}-{TaskContext.get().taskAttemptId()}", 0
        with store.open_output_stream(draft) as out:
            for batch in slices(batches, "text"):
                ids = encoder(tokenizer_file, plain=True).encode(batch.column("text"), end_id)[0]
                if ids.max() > np.iinfo(TOKEN_TYPE).max:
                    raise ValueError("the vocabulary has too many ids for these files")
                out.write(ids.astype(TOKEN_TYPE).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * batch.num_rows), pa.array(np.arange(n, n + batch.num_rows)),
                     batch.column("doc_id")], names=["file", "ordinal", "doc_id"])
                n += batch.num_rows
        store.move(draft, f"{folder}/{name}")

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        write, "file string, ordinal bigint, doc_id bigint"), "token-file-contents")


def scan_flat_files(spark: SparkSession, path: str, end_id: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, ordinal, start, n_tokens`` of every document in the files under
    ``path``; the separator counts as one of its tokens.  Ids after a file's
    last separator are a document without end and are left out."""
    files = spark.read.format("binaryFile").load(f"{path}/*.bin").select("path", "length").where("length > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                       F.lit(block_bytes).cast("long"))).alias("at"))

    def search(batches):
        for batch in batches:
            for name, at in zip(batch.column("path").to_pylist(), batch.column("at").to_pylist()):
                store, file = open_path(name)
                with store.open_input_file(file) as data:
                    ids = np.frombuffer(data.read_at(min(block_bytes, data.size() - at), at), TOKEN_TYPE)
                ends = np.flatnonzero(ids == end_id) + at // TOKEN_BYTES + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.rsplit("/", 1)[1]]), pa.array([at]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "at", "ends"])

    found = stored(blocks.repartition("path", "at").mapInArrow(search, "file string, at bigint, ends array<bigint>"),
                   "separators")
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    begun = (found.select("file", "at", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
             .select("file", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ordinal"),
                     F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("begin")))
    return (found.join(begun, ["file", "at"])
            .select("file", "ordinal", F.posexplode(F.transform("ends", lambda end, i: F.struct(
                F.coalesce(F.get("ends", i - 1), F.col("begin")).alias("start"), end.alias("end")))).alias("i", "d"))
            .select("file", (F.col("ordinal") + F.col("i")).alias("ordinal"), "d.start",
                    (F.col("d.end") - F.col("d.start")).alias("n_tokens")))
