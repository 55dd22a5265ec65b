"""The whole way from documents to sequences.  All rows are made up."""

import collections
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tillroll.llm.queries import tokenizer_file
from tillroll.llm.tables import stored

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "te"], "bb": ["sten", "gra", "olf", "ung", "mar"]}


def prose(lang, seed, n=90):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(n))


def run(spark, folder, texts, items):
    rows = [(i, text, ("aa", "bb")[i % 2], f"s{i % 3}", None if text is None else len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_drops_its_documents_and_the_rest_is_packed_whole(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    clean = {i: prose(("aa", "bb")[i % 2], i) for i in range(60)}
    question = prose("aa", 900, 20)
    dropped = {
        100: None, 101: "", 102: prose("aa", 102, 49), 103: "kalo miru tete " * 40,     # quality
        104: " ".join(str(n * n) for n in range(90)),                                   # no language
        106: clean[0], 108: clean[2] + " kaka", 109: clean[3].upper(),                  # copies
        110: prose("aa", 110, 40) + " " + question.upper().replace(" ", ", ") + " " + prose("aa", 111, 40),  # benchmark
    }
    pieces = run(spark, scratch_dir, clean | dropped, [("q", question), ("other", prose("bb", 901, 20)), ("none", None)])
    found = collections.defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found[piece.doc_id])
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert found == {i: tokenizer.encode(text, add_special_tokens=False).ids + [1] for i, text in clean.items()}


def test_no_documents_give_no_sequences(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    assert run(spark, scratch_dir, {}, []) == []


def test_stored_token_ids_are_compressed_well(spark, scratch_dir):
    # Ids made up for the test: small numbers in four bytes, without repeated runs.
    ids = spark.range(200_000, numPartitions=1).selectExpr("unhex(lpad(hex(pmod(hash(id), 40000)), 8, '0')) AS ids")
    ids.write.option("compression", "snappy").parquet(f"{scratch_dir}/snappy")
    size = lambda files: sum(os.path.getsize(f.removeprefix("file://")) for f in files)
    kept = stored(ids, "token-ids")
    assert size(kept.inputFiles()) < 0.8 * size(spark.read.parquet(f"{scratch_dir}/snappy").inputFiles())
    assert kept.exceptAll(ids).isEmpty() and kept.count() == 200_000
