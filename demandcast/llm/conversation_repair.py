"""Repair the turn structure of conversations by the cheapest edits.

A repaired conversation is empty, or turns of user and assistant in exchange,
after one optional system turn.  Keeping a row is free, giving it another role
costs 2, leaving it out 3, inserting an empty turn 2, and keeping a truncated
row 1 more.  Blank and duplicate rows have to go.

The search walks over the rows and keeps, for each place in the structure, the
cheapest list of edits that leads there.  Lists share their beginnings as
linked nodes.  Of equally cheap lists the alphabetically least counts: nodes
know their ancestors 1, 2, 4 ... steps back and a hash of the whole list, so
the first difference of two lists is found by halving.

Long conversations are cut into segments that are searched apart, from each
place in the structure, and then joined.  The repaired text is hashed as a
stream, so no conversation has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.common import in_arrow, staged

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SEGMENT = 4096  # rows searched at once

# Places in the structure: before the first turn, or after a turn of this role.
START = ""
PLACES = (START, "s", "u", "a")
COMPLETE = (START, "a")
# Turns that may follow at each place; only one of them can be a new or rewritten one.
FOLLOWING = {START: "su", "s": "u", "u": "a", "a": "u"}
WRITTEN = {START: "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
# Characters that don't count as text.
SPACE = r"\x20\x09-\x0D"


class Edits:
    """A list of edits: its last one, and the lists that are 1, 2, 4 ... edits shorter."""

    __slots__ = ("edit", "length", "hash", "shorter")

    def __init__(self, parent: Edits | None = None, edit: str = ""):
        self.edit = edit
        self.length = parent.length + 1 if parent else 0
        self.hash = (parent.hash * HASH_BASE + ord(edit)) % HASH_PRIME if parent else 0
        self.shorter = [parent] if parent else []
        while self.shorter and len(self.shorter[-1].shorter) >= len(self.shorter):
            self.shorter.append(self.shorter[-1].shorter[len(self.shorter) - 1])

    def first(self, length: int) -> Edits:
        """The list of this one's first ``length`` edits."""
        own = self
        while own.length > length:
            own = own.shorter[(own.length - length).bit_length() - 1]
        return own

    def __str__(self) -> str:
        own, edits = self, []
        while own.length:
            edits.append(own.edit)
            own = own.shorter[0]
        return "".join(reversed(edits))

    def __lt__(self, other: Edits) -> bool:
        length = min(self.length, other.length)
        a, b = self.first(length), other.first(length)
        if a.hash == b.hash:
            return self.length < other.length if same(a, b) else str(self) < str(other)
        # Go back as long as the lists still differ; the next step back is their longest common beginning.
        for k in reversed(range(len(a.shorter))):
            if k < len(a.shorter) and a.shorter[k].hash != b.shorter[k].hash:
                a, b = a.shorter[k], b.shorter[k]
        return a.edit < b.edit if same(a.shorter[0], b.shorter[0]) else str(self) < str(other)


def same(a: Edits, b: Edits) -> bool:
    """Whether two lists of equal length and hash are really equal; shared beginnings are read once."""
    while a is not b and a.length:
        if a.edit != b.edit:
            return False
        a, b = a.shorter[0], b.shorter[0]
    return True


class Search:
    """The cheapest edits from one place in the structure to every other, row by row."""

    def __init__(self, place: str):
        self.best: dict[str, tuple[int, Edits]] = {place: (0, Edits())}
        self._insert()

    def _insert(self) -> None:
        changed = list(self.best)
        while changed:
            place = changed.pop(0)
            cost, edits = self.best[place]
            if offer(self.best, WRITTEN[place], cost + INSERT_COST, edits, INSERT):
                changed.append(WRITTEN[place])

    def add(self, role: str, must_go: bool, truncated: bool) -> None:
        """Take in a row with the first letter of its role."""
        after: dict[str, tuple[int, Edits]] = {}
        for place, (cost, edits) in self.best.items():
            offer(after, place, cost + DELETE_COST, edits, DELETE)
            if not must_go:
                if role and role in FOLLOWING[place]:
                    offer(after, role, cost + TRUNCATED_COST * truncated, edits, KEEP)
                offer(after, WRITTEN[place], cost + REROLE_COST + TRUNCATED_COST * truncated, edits, REROLE)
        self.best = after
        self._insert()


def offer(best: dict[str, tuple[int, Edits]], place: str, cost: int, edits: Edits, edit: str) -> bool:
    """Enter a list of edits if it is better than the one that leads to ``place`` so far."""
    if place in best and best[place][0] < cost:
        return False
    longer = Edits(edits, edit)
    if place in best and best[place][0] == cost and not longer < best[place][1]:
        return False
    best[place] = (cost, longer)
    return True


def _segment_edits(rows: DataFrame) -> DataFrame:
    """Per segment and pair of places: the cheapest edits between them."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, searches = None, {}

        def results() -> list[tuple]:
            return [
                (*key, begin, end, cost, str(edits)) for begin, own in searches.items() for end, (cost, edits) in own.best.items()
            ]

        for batch in batches:
            out = []
            for conversation, segment, role, must_go, truncated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (conversation, segment):
                    out += results()
                    key = (conversation, segment)
                    searches = {place: Search(place) for place in (PLACES if segment else PLACES[:1])}
                for search in searches.values():
                    search.add(role, must_go, truncated)
            if out:
                yield dict(zip(names, zip(*out, strict=True), strict=True))
        if searches:
            yield dict(zip(names, zip(*results(), strict=True), strict=True))

    names = ("conversation", "segment", "begin", "end", "cost", "edits")
    segment = F.floor((F.col("position") - 1) / SEGMENT).cast("long").alias("segment")
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("must_go")
    truncated = F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated")
    rows = rows.select("conversation", segment, F.substring("role", 1, 1), must_go, truncated, "position")
    rows = rows.repartition("conversation", "segment").sortWithinPartitions("conversation", "segment", "position")
    return in_arrow(
        rows.drop("position"), "conversation long, segment long, begin string, end string, cost long, edits string", searched
    )


def _joined_edits(segments: DataFrame) -> DataFrame:
    """The cheapest edits of each whole conversation."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conversation, segment, before, after = None, None, {}, {START: (0, "")}

        def result() -> dict:
            cost, edits = min(after[place] for place in COMPLETE if place in after)
            return {"conversation": [conversation], "cost": [cost], "edits": [edits]}

        for batch in batches:
            for own, number, begin, end, cost, edits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if segment is None or own != conversation:
                    if segment is not None:
                        yield result()
                    conversation, segment, before, after = own, number, {START: (0, "")}, {}
                elif number != segment:
                    segment, before, after = number, after, {}
                if begin in before:
                    option = (before[begin][0] + cost, before[begin][1] + edits)
                    after[end] = min(after.get(end, option), option)
        if segment is not None:
            yield result()

    order = ["conversation", "segment", "begin", "end"]
    segments = segments.repartition("conversation").sortWithinPartitions(*order)
    return in_arrow(segments, "conversation long, cost long, edits string", joined)


def _repaired_hashes(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, one line ``role:text`` per turn."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Each conversation begins with a row that holds its edits.
        conversation, edits, at, place, digest = None, None, 0, START, sha256()

        def write(role: str, text: str) -> None:
            digest.update((("\n" if place else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))

        def insert() -> None:
            nonlocal at, place
            while edits[at : at + 1] == INSERT:
                write(ROLES[WRITTEN[place]], "")
                at, place = at + 1, WRITTEN[place]

        for batch in batches:
            out = []
            for own, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if edits is not None:
                        out.append((conversation, digest.hexdigest()))
                    conversation, edits, at, place, digest = own, text, 0, START, sha256()
                else:
                    edit = edits[at]
                    at += 1
                    if edit == KEEP:
                        write(role, text)
                        place = role[0]
                    elif edit == REROLE:
                        write(ROLES[WRITTEN[place]], text)
                        place = WRITTEN[place]
                insert()
            if out:
                yield dict(zip(("conversation", "repaired_sha256"), zip(*out, strict=True), strict=True))
        if edits is not None:
            yield {"conversation": [conversation], "repaired_sha256": [digest.hexdigest()]}

    first = edits.select("conversation", F.lit(0).alias("position"), F.lit("").alias("role"), F.col("edits").alias("text"))
    both = first.union(rows.select("conversation", "position", "role", "text"))
    both = both.repartition("conversation").sortWithinPartitions("conversation", "position")
    return in_arrow(both, "conversation long, repaired_sha256 string", hashed)


def marked_rows(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) with their position in the conversation, first fault and whether they break the order.

    Rows are ordered by turn, nulls first, and equal turns by role and text.
    Null roles and texts count as empty.
    """

    def of(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    rows = rows.select(F.col("conv_id").cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"),
                       of("role").alias("role"), of("text").alias("text"))
    in_order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("position", F.row_number().over(in_order))
    pair = F.concat(F.substring(F.lag("role").over(in_order), 1, 1), F.substring("role", 1, 1))
    rows = rows.withColumn("illegal", (F.col("position") > 1) & ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(False)))
    rows = rows.withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)))
    copy = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("position"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(copy > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    return rows.withColumn("fault", fault)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired text of each conversation.

    ``rows`` has conv_id, turn, role and text.  Returns conv_id, ``gaps``
    (missing turn numbers), the number of ``blank``, ``duplicate`` and
    ``truncated`` rows by each row's first fault, ``illegal`` changes of role,
    the ``cost`` of the repair, its edits as ``audit`` (K keep, R new role, D
    delete, I insert) and the hash of the repaired text.  ``conversations``
    may name more ids (conv_id) to report; those without rows have no faults
    and an empty text.  Rows with a null conv_id form one conversation.
    """
    marked = staged(marked_rows(rows), "conversation-rows")
    edits = staged(_joined_edits(_segment_edits(marked)), "conversation-edits")
    counts = marked.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    result = counts.withColumnRenamed("conversation", "conv_id")
    for table in (edits, _repaired_hashes(marked, edits)):
        table = table.withColumnRenamed("conversation", "_of")
        result = result.join(table, F.col("conv_id").eqNullSafe(F.col("_of"))).drop("_of")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("_of")).distinct()
        result = ids.join(result, F.col("conv_id").eqNullSafe(F.col("_of")), "left").withColumn("conv_id", F.col("_of"))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return result.select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers],
        F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
    )
