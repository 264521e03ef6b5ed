"""Token records: exact round trip, order, random access and damage; all texts are made up."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm import token_records
from demandcast.llm.token_ids import VOCABULARY
from demandcast.session import run_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["alpha", "Beta.", "gamma,", "日本", "x1", "<|endoftext|>", "\ufffd\ufffd\n"]
    own = {i: " ".join(rng.choices(words, k=rng.randrange(60))) for i in rng.sample(range(-500, 5000), 300)}
    return own | {-7: None, 9001: "", 9002: "long " * 30_000}


def test_round_trip(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("record", F.lit("x"))
    folder, index = run_dir(spark, "records"), run_dir(spark, "index")
    width = token_records.write_records(docs.repartition(5), folder, PATH)
    # Small splits cut the files inside records.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        token_records.write_offset_index(spark, folder, index, width)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = spark.read.parquet(index).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    plain, start = Tokenizer.from_file(PATH), 0
    for row in rows:
        ids = np.array(plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    row = rows[150]
    with open(row.file.removeprefix("file:"), "rb") as file:
        sequence = token_records.record_at(file, row.offset)
    assert struct.unpack_from(token_records.HEAD, sequence)[2] == row.doc_id
    orders = [[r.doc_id for r in token_records.shuffled_records(spark, folder, s, width).collect()] for s in (1, 1, 2)]
    assert orders[0] == orders[1] != orders[2] and sorted(orders[2]) == sorted(texts)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (None, None)], "doc_id long, text string")
    for table, expected in ((docs, [None, None, 3, 3]), (docs.limit(0), [])):
        folder = run_dir(spark, "records")
        width = token_records.write_records(table, folder, PATH)
        assert sorted((r.doc_id for r in token_records.read_records(spark, folder, width).collect()), key=str) == sorted(expected, key=str)


def test_damage_is_noticed():
    record = token_records.framed(b"made-up sequence")
    assert token_records.unframed(record) == b"made-up sequence"
    for place in range(len(record)):
        broken = bytearray(record)
        broken[place] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_records.unframed(bytes(broken))
