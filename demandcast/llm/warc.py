"""Write web pages as WARC archives and read archives back.

Archives are plain concatenated records, so they can be cut into splits and
read by many tasks.  A task cannot tell a record's start from the same
characters inside a payload.  Each place that looks like a start is therefore
only a candidate: its header gives the offset where the next record has to
begin.  Following these offsets from the start of the file, by pointer
jumping, reaches the real records and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.common import read_table, small, staged
from demandcast.session import run_dir

MAGIC = "WARC/1.0\r\n"
END_OF_HEADER = "\r\n\r\n"
END_OF_RECORD = "\r\n\r\n"
ID_PREFIX = "urn:page:"

# Digits of Spark's base conversion and those of base 32 as archives write it.
CONVERTED_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32: each five hexadecimal digits make four characters."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONVERTED_DIGITS, BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page into new archive files under ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id becomes a response record and the others revisit
    records, which name it and carry no payload.  Null payloads are empty;
    pages with a null id are always responses.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(url_column, F.lit("")), r"\s", "%20").alias("url"),
        payload.alias("payload"),
        sha1_base32(payload.cast("binary")).alias("digest"),
    )
    copies = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    firsts = copies.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest").join(firsts, "digest")
    revisits = staged(again.where("id <> first").distinct(), "revisits")
    rows = rows.join(small(revisits), ["id", "digest"], "left")
    body = F.when(F.col("first").isNull(), F.col("payload")).otherwise("")
    record = F.concat(
        F.lit(MAGIC),
        F.when(F.col("first").isNull(), "WARC-Type: response\r\n").otherwise("WARC-Type: revisit\r\n"),
        _header("WARC-Record-ID", F.concat(F.lit("<" + ID_PREFIX), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.coalesce(_header("WARC-Refers-To", F.concat(F.lit("<" + ID_PREFIX), "first", F.lit(">"))), F.lit("")),
        F.lit("Content-Type: text/html\r\n"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
        F.lit(END_OF_HEADER),
        body,
    )
    rows.select(record.alias("value")).write.option("lineSep", END_OF_RECORD).text(folder)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(name + ": "), value, F.lit("\r\n"))


def _field(header: str, name: str) -> Column:
    """A header field's value; null when it is missing."""
    value = F.regexp_extract(F.col(header), rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: file, header fields, ``length`` and ``payload`` (binary).

    Bytes after a broken record are not returned, as nothing tells where the
    next record begins.
    """
    # The reader cuts the files at every magic string and drops it.  How it deals them to tasks depends on
    # the number of cores, so the pieces are read once and written with their places.
    texts = spark.read.option("lineSep", MAGIC).text(folder)
    pieces = texts.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )
    pieces = staged(pieces, "pieces", "zstd")
    candidates = staged(_successors(pieces), "candidates")
    records = staged(candidates.join(_reachable(candidates), ["file", "offset"], "left_semi"), "records")
    # Nearly all pieces are whole records, so it is the few others that are looked up.
    whole = records.where("length <= available").select("position")
    others = staged(pieces.select("position").join(whole, "position", "left_anti"), "other-pieces")
    in_one = pieces.join(small(others), "position", "left_anti")
    in_one = in_one.withColumn("header", F.substring_index("value", END_OF_HEADER, 1))
    in_one = in_one.withColumn("length", _field("header", "Content-Length").cast("int")).withColumn(
        "payload", F.substring(F.col("value").cast("binary"), F.octet_length("header") + len(END_OF_HEADER) + 1, F.col("length"))
    )
    columns = ["file", "header", "length", "payload"]
    result = in_one.select(*columns)
    cut = records.where("length > available")
    if not cut.isEmpty():
        result = result.union(_rejoined(pieces, candidates, cut).select(*columns))
    return result.select(
        "file",
        _field("header", "WARC-Type").alias("type"),
        _field("header", "WARC-Record-ID").alias("record_id"),
        _field("header", "WARC-Target-URI").alias("uri"),
        _field("header", "WARC-Payload-Digest").alias("digest"),
        _field("header", "WARC-Refers-To").alias("refers_to"),
        "length",
        "payload",
    )


def _successors(pieces: DataFrame) -> DataFrame:
    """Offset of each piece in its file and of the record that has to follow it."""
    header = F.substring_index("value", END_OF_HEADER, 1)
    parts = pieces.select(
        "file",
        "block",
        "position",
        F.octet_length("value").cast("long").alias("bytes"),
        F.when(F.col("value").contains(END_OF_HEADER), header).alias("header"),
    )
    parts = parts.withColumn("header_bytes", F.octet_length("header"))
    parts = parts.withColumn("length", _field("header", "Content-Length").try_cast("int"))
    # The text before the first magic string has none in front of it.
    in_block = Window.partitionBy("file", "block").orderBy("position")
    first = (F.col("block") == 0) & (F.row_number().over(in_block) == 1)
    parts = parts.withColumn("size", F.col("bytes") + F.when(first, 0).otherwise(len(MAGIC)))
    parts = parts.withColumn("before", F.sum("size").over(in_block) - F.col("size")).withColumn("is_first", first)
    sizes = parts.groupBy("file", "block").agg(F.sum("size").alias("block_size"))
    in_file = Window.partitionBy("file").orderBy("block")
    starts = sizes.select("file", "block", (F.sum("block_size").over(in_file) - F.col("block_size")).alias("start"))
    offset = F.col("start") + F.col("before")
    body = F.col("header_bytes") + len(MAGIC) + len(END_OF_HEADER)
    return parts.join(starts, ["file", "block"]).where(~F.col("is_first")).select(
        "file",
        "position",
        offset.alias("offset"),
        "length",
        (F.col("bytes") - F.col("header_bytes") - len(END_OF_HEADER)).alias("available"),
        (offset + body + F.col("length") + len(END_OF_RECORD)).alias("next"),
    )


def _reachable(candidates: DataFrame) -> DataFrame:
    """File and offset of the records that are reached from the start of their file.

    Every round doubles how far each pointer leads, so a file of n records
    takes log2(n) rounds.
    """
    state = candidates.select("file", "offset", "next", (F.col("offset") == 0).alias("reached"))
    while True:
        ahead = state.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        jumps = state.where("next is not null").join(ahead, ["file", "next"])
        moved = jumps.select("file", "offset", F.col("after").alias("next"), "reached")
        marked = jumps.where("reached").select("file", F.col("next").alias("offset"), F.lit(None).cast("long"), "reached")
        kept = state.select("file", "offset", F.lit(None).cast("long").alias("next"), "reached")
        state = staged(
            kept.union(moved)
            .union(marked)
            .groupBy("file", "offset")
            .agg(F.max("next").alias("next"), F.max("reached").alias("reached")),
            "jumps",
        )
        if state.where("reached and next is not null").isEmpty():
            return state.where("reached").select("file", "offset")


def _rejoined(pieces: DataFrame, candidates: DataFrame, cut: DataFrame) -> DataFrame:
    """Records whose payload holds the magic string, put together from the pieces it was cut into."""
    cut = cut.select("file", F.col("offset").alias("record"), F.col("next").alias("end"))
    places = candidates.select("file", "position", "offset")
    # Records of a file don't overlap, so each piece belongs to one of them at most.
    inside = staged(
        places.join(cut, (places["file"] == cut["file"]) & places["offset"].between(F.col("record"), F.col("end") - 1))
        .drop("file"),
        "inside",
    )
    found = pieces.join(small(inside.select("position", "offset", "record")), "position")
    parts = F.sort_array(F.collect_list(F.struct("offset", "value")))
    text = F.array_join(F.transform(parts, lambda part: part["value"]), MAGIC)
    joined = found.groupBy("file", "record").agg(text.alias("text"))
    joined = joined.withColumn("header", F.substring_index("text", END_OF_HEADER, 1))
    joined = joined.withColumn("length", _field("header", "Content-Length").cast("int"))
    payload = F.substring(F.col("text").cast("binary"), F.octet_length("header") + len(END_OF_HEADER) + 1, F.col("length"))
    return joined.withColumn("payload", payload)


def page_records(records: DataFrame) -> DataFrame:
    """One row per record: page id, size and digest of its full payload, type and the page a revisit refers to."""
    rows = records.select(
        F.regexp_extract("record_id", ID_PREFIX + r"(-?\d+)", 1).alias("page"),
        F.regexp_extract(F.coalesce("refers_to", F.lit("")), ID_PREFIX + r"(-?\d+)", 1).alias("first"),
        F.col("type").alias("record_type"),
        F.length("payload").cast("long").alias("own_bytes"),
        sha1_base32(F.col("payload")).alias("own_digest"),
    )
    rows = staged(rows.withColumn("page_id", F.col("page").try_cast("long")), "page-records")
    responses = rows.where("record_type = 'response'").select(
        F.col("page").alias("first"), F.col("own_bytes").alias("bytes"), F.col("own_digest").alias("digest")
    )
    revisits = rows.where("record_type = 'revisit'").join(responses.dropDuplicates(["first"]), "first", "left")
    return (
        rows.where("record_type <> 'revisit'")
        .select(
            "page_id",
            F.col("own_bytes").alias("payload_bytes"),
            F.col("own_digest").alias("payload_digest"),
            "record_type",
            F.lit(None).cast("long").alias("refers_to"),
        )
        .union(revisits.select("page_id", "bytes", "digest", "record_type", F.col("first").cast("long")))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    folder = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return page_records(read_archives(spark, folder))
