"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record frames one document's sequence, all numbers little-endian:

    8 bytes   length of the sequence part
    4 bytes   masked checksum of these 8 bytes
    8 bytes   records before this one in the file
    8 bytes   tokens before this one in the file
    8 bytes   document id
    n ids     2 bytes each, 4 for vocabularies of over ``TWO_BYTE_IDS`` ids
    4 bytes   masked checksum of the sequence part (the four parts above)
    16 bytes  ``END_MARK``

The end mark lets Spark's text source write the records to any storage and cut
large files between tasks.  It cannot occur inside a record: its bytes 0xEF
stand at odd and even places, so ids would need one as a high byte, and the
longest stretch without ids or zero bytes is shorter than the mark.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.common import in_arrow, read_table, small, staged
from demandcast.llm.token_ids import VOCABULARY, batch_encoder, larger_batches
from demandcast.session import run_dir

END_MARK = "\ufffd" * 5 + "\n"
TWO_BYTE_IDS = 0xEF00
LENGTH, LENGTH_BYTES = "<Q", 8
CHECKSUM, CHECKSUM_BYTES = "<I", 4
HEAD, HEAD_BYTES = "<QQq", 24
FRAME_BYTES = LENGTH_BYTES + 2 * CHECKSUM_BYTES + HEAD_BYTES + len(END_MARK.encode())
KNOWN_WORDS = 1_000_000  # that a worker remembers with their ids, about 150 MB
NO_ID = -(2**63)  # stands for a null document id


def masked_checksum(data: bytes) -> bytes:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay useful."""
    crc = zlib.crc32(data)
    return struct.pack(CHECKSUM, ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def framed(sequence: bytes) -> bytes:
    """A record without its end mark."""
    length = struct.pack(LENGTH, len(sequence))
    return b"".join((length, masked_checksum(length), sequence, masked_checksum(sequence)))


def unframed(record: bytes) -> bytes:
    """The sequence part of a record; an error when a length or checksum does not fit."""
    length, start = record[: LENGTH_BYTES], LENGTH_BYTES + CHECKSUM_BYTES
    sequence = record[start : -CHECKSUM_BYTES]
    if (
        record[LENGTH_BYTES : start] != masked_checksum(length)
        or struct.unpack(LENGTH, length)[0] != len(sequence)
        or record[-CHECKSUM_BYTES :] != masked_checksum(sequence)
    ):
        raise ValueError("damaged token record")
    return sequence


def record_at(file: BinaryIO, offset: int) -> bytes:
    """The sequence part of the record that begins at ``offset`` of an open file."""
    file.seek(offset)
    head = file.read(LENGTH_BYTES + CHECKSUM_BYTES)
    return unframed(head + file.read(struct.unpack(LENGTH, head[: LENGTH_BYTES])[0] + CHECKSUM_BYTES))


def write_records(docs: DataFrame, folder: str, tokenizer: str) -> int:
    """Write one record per row of ``docs`` (doc_id, text) to new files under ``folder``, in ascending doc_id order.

    Null texts count as empty; every sequence ends with the end-of-document id.
    Rows with equal ids are all written, next to each other, and those with a
    null id come first.  Returns the bytes per token id.
    """
    width = 2 if batch_encoder(tokenizer).size <= TWO_BYTE_IDS else 4

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, number, before = batch_encoder(tokenizer, KNOWN_WORDS), 0, 0
        for batch in larger_batches(batches):
            ids, starts = encoder.batch(batch.column(1))
            raw, out = ids.astype(f"<u{width}").tobytes(), []
            places = starts.tolist()
            for doc_id, a, b in zip(batch.column(0).to_pylist(), places, places[1:], strict=False):
                head = struct.pack(HEAD, number, before, NO_ID if doc_id is None else doc_id)
                out.append(framed(head + raw[width * a : width * b]))
                number, before = number + 1, before + b - a
            yield {"record": out}

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The text's hash in the sort key spreads rows that share an id over several tasks.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = in_arrow(source.repartitionByRange(*order).sortWithinPartitions(*order), "record binary", records)
    options = {"lineSep": END_MARK, "compression": "none", "maxRecordsPerFile": 0}
    rows.select(F.col("record").cast("string").alias("value")).write.options(**options).text(folder)
    return width


def read_records(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """All records of the files in ``folder``, with their checksums verified.

    Returns ``file``, ``offset`` (where the record begins in it), ``doc_id``,
    ``tokens_before`` (in the file), ``n_tokens`` and ``ids`` (binary,
    unsigned 32-bit little-endian).
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sequences = [unframed(record) for record in batch.column(1).to_pylist()]
            heads = [struct.unpack_from(HEAD, sequence) for sequence in sequences]
            ids = [np.frombuffer(sequence, f"<u{width}", offset=HEAD_BYTES).astype("<u4") for sequence in sequences]
            yield {
                "file": batch.column(0),
                "offset": [number * FRAME_BYTES + before * width for number, before, _ in heads],
                "doc_id": [None if doc_id == NO_ID else doc_id for _, _, doc_id in heads],
                "tokens_before": [before for _, before, _ in heads],
                "n_tokens": [len(own) for own in ids],
                "ids": [own.tobytes() for own in ids],
            }

    records = spark.read.schema("value string").option("lineSep", END_MARK).text(folder)
    records = records.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary"))
    schema = "file string, offset long, doc_id long, tokens_before long, n_tokens long, ids binary"
    return in_arrow(records, schema, parsed)


def write_offset_index(spark: SparkSession, folder: str, index: str, width: int = 2) -> None:
    """Read the records back and write a Parquet table that tells where each one lies.

    Its columns are ``file``, ``offset``, ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32``.
    """
    records = read_records(spark, folder, width).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    records = staged(records, "token-records")
    # One row per file; the number in a file's name gives its place in the order.
    files = records.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    placed = records.join(small(staged(files, "token-files")), "file")
    start = F.col("first") + F.col("tokens_before")
    placed.select("file", "offset", "doc_id", start.alias("start"), "n_tokens", "ids_crc32").write.parquet(index)


def shuffled_records(spark: SparkSession, folder: str, seed: int, width: int = 2) -> DataFrame:
    """All records in a random order that depends only on the seed, for one pass of training."""
    records = read_records(spark, folder, width)
    order = F.xxhash64("file", "offset", F.lit(seed))
    return records.repartitionByRange(order).sortWithinPartitions(order)


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and describe each one as the files hold it."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    folder, index = run_dir(spark, "token-records"), run_dir(spark, "token-index")
    width = write_records(read_table(spark, data_dir, "documents"), folder, tokenizer)
    write_offset_index(spark, folder, index, width)
    return spark.read.parquet(index).select("doc_id", "start", "n_tokens", "ids_crc32")
