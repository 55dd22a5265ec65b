"""Operators on tokens and shards: exact round trips.  All rows are made up."""

import collections
import os
import tracemalloc
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import packing, sharding, token_files, token_scan
from tillroll.llm.encoding import TextEncoder
from tillroll.llm.queries import SEPARATOR, VOCABULARY

TEXTS = [None, "", "Plain words, twice. Plain words!", "it's I'll x' . y'. straße ÉCOLE é.",
         "<|endoftext|> 3½ a\x00b \x00", "日本語。 İx ΣΑΣ.", "long " * 9000]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, VOCABULARY)


def library_ids(vocabulary, texts, plain=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = plain
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.fixture(scope="module")
def ids(vocabulary):
    return library_ids(vocabulary, TEXTS)


@pytest.mark.parametrize("plain", [False, True])
def test_ids_are_those_of_the_library(vocabulary, plain):
    letters = [chr(c) for c in range(0x80, 0x30000) if unicodedata.category(chr(c))[0] in "LM"]
    texts = TEXTS + ["a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext|>"] + [f"{x}. {x}a-{x}" for x in letters]
    found, counts = TextEncoder(vocabulary, plain).encode(pa.array(texts, pa.string()))
    ends = np.cumsum(counts)
    for text, start, end, want in zip(texts, ends - counts, ends, library_ids(vocabulary, texts, plain)):
        assert found[start:end].tolist() == want + [1], text


def test_ids_are_put_together_without_longer_arrays_beside_them(vocabulary):
    encoder, texts = TextEncoder(vocabulary), pa.array(["some plain words, " * 20_000] * 5)
    encoder.encode(texts)
    tracemalloc.start()
    try:
        found, _ = encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 8 * len(found)
    finally:
        tracemalloc.stop()


@pytest.fixture
def docs(spark):
    rows = [(i, t, "big" if i != 2 else None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_token_files_round_trip(spark, docs, ids, vocabulary, scratch_dir):
    path = os.path.join(scratch_dir, "orc")
    token_files.write_token_files(docs, path, vocabulary)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    assert [found[i].ids for i in range(len(TEXTS))] == [x + [1] for x in ids]
    assert [found[i].start for i in range(len(TEXTS))] == [sum(len(x) + 1 for x in ids[:i]) for i in range(len(TEXTS))]
    one = token_files.read_token_files(spark, path, [3])
    assert [r.doc_id for r in one.collect()] == [3]
    assert "In(doc_id" in one._jdf.queryExecution().toString() or "EqualTo(doc_id" in one._jdf.queryExecution().toString()


def test_flat_files_are_counted_over_any_blocks(spark, docs, vocabulary, scratch_dir):
    # The id that separates documents must not come from a text.
    ids = library_ids(vocabulary, TEXTS, plain=True)
    path = os.path.join(scratch_dir, "flat")
    contents = token_scan.write_flat_files(docs, path, vocabulary, SEPARATOR)
    for block in (64, 1 << 20):
        found = token_scan.scan_flat_files(spark, path, SEPARATOR, block).join(contents, ["file", "ordinal"])
        assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: len(x) + 1 for i, x in enumerate(ids)}


@pytest.mark.parametrize("targets", [None, {"big": 0.1, "": 0.9}])
def test_packing_keeps_every_token_once(docs, ids, vocabulary, targets):
    pieces = packing.pack(docs, vocabulary, targets=targets, sequence=256, chunk=32).collect()
    whole, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(whole[p.doc_id]) and p.length == len(p.ids) // 4
        whole[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(sequences[p.sequence_id])
        sequences[p.sequence_id].append(p.length)
    assert [whole[i] for i in range(len(TEXTS))] == [x + [1] for x in ids]
    sizes = [sum(sequences[i]) for i in range(len(sequences))]
    assert set(sizes[:-1]) <= {256} and 0 < sizes[-1] <= 256


def test_turns_follow_the_shares():
    rotation = packing.Rotation([700, 200, 100], [7, 2, 1], 1)
    queue = np.repeat([0, 1, 2], [700, 200, 100])
    turns = rotation.turn(queue, np.concatenate([np.arange(700), np.arange(200), np.arange(100)]))
    assert sorted(turns) == list(range(1000))
    for start in range(0, 1000, 50):
        assert np.bincount(queue[(turns >= start) & (turns < start + 50)], minlength=3).tolist() == [35, 10, 5]


def test_every_small_source_keeps_its_share(spark, vocabulary):
    rows = [(i, "a " * 63, f"s{i % 1100}") for i in range(8800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, vocabulary, sequence=64, chunk=8).select("doc_id", "sequence_id", "length").collect()
    total = sum(p.length for p in pieces)
    early = collections.Counter()
    for p in pieces:
        if 2 * 64 * p.sequence_id < total:
            early[p.doc_id % 1100] += p.length
    assert len(early) == 1100 and max(early.values()) - min(early.values()) <= 16


def test_curve_goes_from_cell_to_neighbour():
    for n, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * n), -1).reshape(-1, n)
        place = sharding.hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_texts_with_a_common_beginning_have_ranges_of_their_own(spark):
    hosts = [f"https://www.example.org/{i:02}" for i in range(16)]
    rows = [(h,) for h in hosts for _ in range(10)] + [(None,), ("",), (hosts[3],)]
    df = spark.createDataFrame(rows, "host string")
    found = dict(df.select("host", sharding.text_range(df, "host", 3).alias("range")).distinct().collect())
    assert found[None] == found[""] == 0
    ranges = [found[h] for h in hosts]
    assert ranges == sorted(ranges) and collections.Counter(ranges) == {r: 2 for r in range(8)}
    empty = df.where("false")
    assert empty.select(sharding.curve_place(empty, ["host"])).count() == 0


def test_shards_are_even_and_hold_every_row(spark, scratch_dir):
    rows = [(i, f"s{i % 7}" if i % 11 else None, i * i % 97, 1 + i % 13) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, source string, length int, size int")
    shards = sharding.assign_shards(df.drop("size"), "id", ["source", "length"], df["length"] % 13 + 1, 8)
    found = shards.collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(found) == 600 and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 26
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    path = os.path.join(scratch_dir, "shards")
    sharding.write_shards(df, shards, "id", path)
    assert spark.read.parquet(path).where("shard = 3").count() == len(slots[3])
