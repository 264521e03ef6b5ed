"""Lines that a site repeats on many of its pages, found and removed with DataFrame functions only.

Copies of one page repeat all its lines, which are its content and no
boilerplate.  Exact and near copies therefore count as one page: pages are
grouped by keys of a few minimum hashes over their four-word shingles, which
copies mostly share.  Pages with a large common frame may share them too, but
have text of their own: a page of which a sixth or more is in few pages of its
group counts by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_table, small, staged

# A line is boilerplate when more than this share of its site's pages hold it ...
MAX_SHARE = 0.01
# ... or this share if it has few words, as pages also repeat short lines by chance ...
MAX_SHORT_SHARE = 0.1
SHORT = 5  # words, by single spaces; lines with fewer are short
# ... and at least this many do, so that small sites keep their own text.
MIN_PAGES = 5
SKETCH = 64  # smallest shingle hashes of a page that stand for all of them
# Copies of similarity 0.8 miss a key of their group once in 70 cases.
COPY_KEYS = 6
HASHES_PER_KEY = 3
# A page with at least this share of shingles that are rare in its group is no copy ...
OWN_SHARE = 1 / 6
# ... where shingles are rare on fewer pages of the group than this share of them, or than RARE_PAGES.
RARE_SHARE = 0.05
RARE_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """Hash of a line without outer white space; null for blank lines, which are never boilerplate.

    The hashes of short lines are odd, those of others even.
    """
    bare = F.trim(line, F.lit(" \t\r"))
    short = F.substring_index(bare, " ", SHORT - 1) == bare
    return F.when(bare != "", F.shiftleft(F.xxhash64(bare), 1) + short.cast("long"))


def _copy_keys(text: Column) -> Column:
    """``keys``, ``COPY_KEYS`` hashes that near copies mostly share, and the ``sketch`` they are made of.

    Null for texts under four words.
    """

    def joined(items: Column, distance: int) -> Column:
        def pairs(own: Column) -> Column:
            count = F.greatest(F.size(own) - distance, F.lit(0))
            return F.zip_with(F.slice(own, 1, count), F.slice(own, distance + 1, count), lambda a, b: F.xxhash64(a, b))

        # The one-element array lets the slices read items that are computed once.
        return F.get(F.transform(F.array(items), pairs), F.lit(0))

    def keys(sketch: Column) -> Column:
        def key(seed: int) -> Column:
            mixed = F.transform(sketch, lambda h: F.xxhash64(h, F.lit(seed)))
            return F.xxhash64(F.lit(seed), F.slice(F.sort_array(mixed), 1, HASHES_PER_KEY))

        keys = F.array(*map(key, range(COPY_KEYS)))
        return F.struct(keys.alias("keys"), sketch.alias("sketch"))

    shingles = joined(joined(F.split(text, r"\s+"), 1), 2)
    sketches = F.array(F.slice(F.sort_array(F.array_distinct(shingles)), 1, SKETCH))
    # The one-element array lets all keys read a sketch that is computed once.
    return F.get(F.transform(F.filter(sketches, lambda s: F.size(s) > 0), keys), F.lit(0))


def _with_page(pages: DataFrame) -> DataFrame:
    """``page`` for each row of (site, own, keys, copy): equal for exact and near copies within a site."""
    keys = pages.select("site", "own", F.explode("copy.keys").alias("key"))
    keys = keys.select("own", F.xxhash64("site", "key").alias("key")).groupBy("own", "key").agg(F.count("*").alias("n"))
    keys = staged(keys, "copy-keys")
    groups = keys.groupBy("key").agg(F.sum("n").alias("size")).where(F.col("size") >= MIN_PAGES)
    shared = staged(keys.drop("n").join(small(staged(groups, "copy-groups")), "key"), "shared-keys")
    # Copies that miss their group's most frequent key reach it through a copy that has both keys.
    largest = shared.groupBy("own").agg(F.max(F.struct("size", "key")).alias("largest"))
    merged = staged(shared.join(largest, "own").groupBy("key").agg(F.max("largest").alias("largest")), "merged-keys")
    copies = shared.join(small(merged), "key").groupBy("own").agg(F.max("largest").alias("largest"))
    copies = staged(copies.select("own", F.col("largest.key").alias("group")), "copies")
    copies = small(staged(_without_own_text(pages, copies), "true-copies"))
    return pages.join(copies, "own", "left").select("site", "keys", F.coalesce("group", "own").alias("page"))


def _without_own_text(pages: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``copies`` (own, group) whose pages consist of shingles that their group shares."""
    sketches = pages.select("own", "copy.sketch").join(small(copies), "own").groupBy("own")
    sketches = staged(sketches.agg(F.any_value("group").alias("group"), F.any_value("sketch").alias("sketch")), "copy-sketches")
    shingles = sketches.select("own", "group", F.explode("sketch").alias("shingle"))
    enough = F.greatest(F.lit(RARE_PAGES), RARE_SHARE * F.count("*")).alias("enough")
    common = shingles.groupBy("group", "shingle").agg(F.count("*").alias("n"))
    common = common.join(small(staged(sketches.groupBy("group").agg(enough), "group-sizes")), "group").where("n >= enough")
    common = small(staged(common.select("group", "shingle"), "common-shingles"))
    shares = shingles.join(common, ["group", "shingle"]).groupBy("own").agg(F.count("*").alias("common"))
    true = sketches.join(shares, "own").where(F.col("common") > (1 - OWN_SHARE) * F.size("sketch"))
    return true.select("own", "group")


def site_line_shares(docs: DataFrame, site_column: str = "source", text_column: str = "text") -> DataFrame:
    """Of each site and line: ``site``, ``line_key``, ``pages`` with the line, ``site_pages`` and their ratio ``share``.

    A page counts once per line however often it repeats it, and with all its
    exact and near copies.  Pages with a null site form one site of their own;
    the null texts of a site count as one page without lines.
    """
    pages = docs.select(F.col(site_column).cast("string").alias("site"), F.col(text_column).alias("text"))
    keys = F.array_distinct(F.transform(_lines(F.col("text")), _line_key)).alias("keys")
    pages = pages.select("site", F.xxhash64("site", "text").alias("own"), keys, _copy_keys(F.col("text")).alias("copy"))
    pages = staged(_with_page(staged(pages, "page-keys")), "pages")
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("site_pages"))
    lines = pages.select("site", "page", F.explode("keys").alias("line_key")).where("line_key is not null").distinct()
    counts = lines.groupBy("site", "line_key").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    joined = counts.join(totals.withColumnRenamed("site", "of_site"), F.col("site").eqNullSafe(F.col("of_site")))
    return joined.select("site", "line_key", "pages", "site_pages", (F.col("pages") / F.col("site_pages")).alias("share"))


def drop_boilerplate_lines(
    docs: DataFrame,
    max_share: float = MAX_SHARE,
    site_column: str = "source",
    text_column: str = "text",
    max_short_share: float = MAX_SHORT_SHARE,
) -> DataFrame:
    """``docs`` with the same rows and columns, its texts without their site's boilerplate lines.

    Lines keep their order; a text that is all boilerplate becomes empty and a
    null text stays null.
    """
    # Few lines can reach the share: a site has at most (lines per page / max_share) of them.
    limit = F.when(F.col("line_key") % 2 != 0, max_short_share).otherwise(max_share)
    shares = site_line_shares(docs, site_column, text_column).where(F.col("share") > limit)
    dropped = staged(
        shares.groupBy("site").agg(F.collect_set("line_key").alias("_boilerplate")).withColumnRenamed("site", "_site"),
        "boilerplate",
    )
    boilerplate = dropped["_boilerplate"]
    joined = docs.join(small(dropped, 10_000), docs[site_column].cast("string").eqNullSafe(dropped["_site"]), "left")
    kept = F.filter(
        _lines(docs[text_column]),
        lambda line: ~F.coalesce(F.array_contains(boilerplate, _line_key(line)), F.lit(False)),
    )
    text = F.when(boilerplate.isNull(), docs[text_column]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == text_column else docs[c] for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than a hundredth of its pages, a tenth for short lines."""
    return drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
