"""Repairing dialogues whose turns were lost, repeated, emptied, cut off or given to the wrong speaker.

Turns are sorted once over the whole table and cut into ranges, so a very long
dialogue is spread over many tasks.  Ranges are settled apart from each other:
each first says what its opening turns cost from every state, which gives the
range before it the cost of what follows; then each says in which state it
ends.  Only these few numbers a range pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendlake.functions.lineage import Workspace
from lendlake.llm import turn_edits
from lendlake.llm.turn_edits import END, START, Paths

BLANKS = " \t\n\x0b\f\r"
RANGE_BITS = 33  # a row's place is its range and, in so many low bits, its number there
ROLES = {turn_edits.USER: "user", turn_edits.ASSISTANT: "assistant"}
SOUND_PAIRS = [(turn_edits.SYSTEM, turn_edits.USER), (turn_edits.USER, turn_edits.ASSISTANT), (turn_edits.ASSISTANT, turn_edits.USER)]


def _numbered(turns: DataFrame) -> DataFrame:
    """All turns in order, each with its place; NULL roles and texts become one blank."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    order = ["conv_id", "turn", "role", "text", "_row"]
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    rows = rows.withColumn("_row", F.monotonically_increasing_id())  # so that many equal rows can be split
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row").withColumn("place", F.monotonically_increasing_id())


def _role_code(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    codes = {"s": turn_edits.SYSTEM, "u": turn_edits.USER, "a": turn_edits.ASSISTANT, "": turn_edits.NO_ROLE}
    return F.coalesce(*[F.when(initial == letter, code) for letter, code in codes.items()], F.lit(turn_edits.OTHER))


def _with_faults(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, place, role code, fault): the first fault of every turn, if any."""
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    said = F.when(last != "", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))  # NULL for a blank turn
    facts = rows.select("conv_id", "turn", "place", _role_code(F.col("role")).alias("role"), said.alias("said"), last.alias("last"))
    first = facts.where("said is not null").groupBy("conv_id", "said").agg(F.min("place").alias("place")).withColumn("_new", F.lit(True))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("_new").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return facts.join(first, ["conv_id", "said", "place"], "left").select("conv_id", "turn", "place", "role", fault.alias("fault"))


def _range(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """One range's turns in order, their kinds, and the place of each dialogue's first turn."""
    table = table.sort_by("place")
    conv = np.asarray(table["conv_id"].to_pylist(), object)
    fault = np.asarray(table["fault"].fill_null("").to_pylist(), object)
    unusable = ((fault == "blank") | (fault == "duplicate")).astype(int)
    kinds = turn_edits.kind(np.asarray(table["role"], int), unusable, (fault == "truncated").astype(int))
    return table, kinds, np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))


def _opening(table: pa.Table) -> pa.Table:
    """What a range's first dialogue costs here, and what its neighbours need to know."""
    table, kinds, first = _range(table)
    end = first[1] if len(first) > 1 else len(kinds)
    costs = turn_edits.stretch_costs(kinds[:end], np.array([0]))[0]
    roles = table["role"]
    row = {"part": table["place"][0].as_py() >> RANGE_BITS, "first": table["conv_id"][0].as_py(), "last": table["conv_id"][-1].as_py()}
    return pa.Table.from_pylist([row | {"whole": len(first) == 1, "costs": costs.ravel().tolist(), "last_role": roles[-1].as_py()}])


def _followed(ranges: list[Row]) -> dict[int, np.ndarray]:
    """For ranges whose last dialogue goes on: what the rest costs from each state."""
    after: dict[int, np.ndarray] = {}
    for this, following in zip(reversed(ranges[:-1]), reversed(ranges[1:]), strict=True):
        if this["last"] == following["first"]:
            rest = after.get(following["part"], END) if following["whole"] else END
            after[this["part"]] = (np.array(following["costs"]).reshape(4, 4) + rest).min(axis=1)
    return after


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults of all turns, and the cheapest edits that make every dialogue alternate.

    ``turns`` has conv_id, turn, role and text, and is taken in order of turn
    (NULL first), then role and text.  A turn's fault is blank (no visible
    character), duplicate (role and text came before in the dialogue) or
    truncated (does not end with . ! or ?).  Afterwards the roles' initials
    read s?(ua)+, or nothing is left.  Keeping a turn is free, giving it
    another role or adding an empty turn costs 2, deleting costs 3, and a
    truncated turn that stays costs 1.  Blank and duplicate turns are deleted.
    Of equally cheap repairs, the one whose edits' initials are the smallest
    string is taken.  Turns without a conv_id are left out.

    Returns (conv_id, turn, place, role, fault) for every turn, and for every
    edit (conv_id, step, edit, cost, role, text, clash): steps rise within a
    dialogue, role and text are NULL for a deleted turn, and clash marks turns
    whose role could not follow the one before.
    """
    work = Workspace(turns.sparkSession, "dialogues")
    rows = work.save("turns", _numbered(turns))
    faults = work.save("faults", _with_faults(rows))
    conv_type = faults.schema["conv_id"].dataType.simpleString()
    by_range = lambda df: df.groupBy(F.shiftright("place", RANGE_BITS))

    opening = f"part long, first {conv_type}, last {conv_type}, whole boolean, costs array<long>, last_role long"
    ranges = sorted(by_range(faults).applyInArrow(_opening, opening).collect(), key=lambda r: r["part"])
    after = _followed(ranges)

    def exits(table: pa.Table) -> pa.Table:
        table, kinds, first = _range(table)
        part = table["place"][0].as_py() >> RANGE_BITS
        states = Paths(kinds[first[-1] :], np.array([0]), after[part]).exits()
        return pa.Table.from_pylist([{"part": part, "states": states.tolist()}])

    going_on = faults.where(F.shiftright("place", RANGE_BITS).isin(list(after))) if after else faults.limit(0)
    states = {r["part"]: r["states"] for r in by_range(going_on).applyInArrow(exits, "part long, states array<long>").collect()} if after else {}
    entry: dict[int, tuple[int, int]] = {}  # state and last role of a dialogue that comes from the range before
    for this, following in zip(ranges, ranges[1:], strict=False):
        if this["part"] in after:
            begun = entry.get(this["part"], (START, 0))[0] if this["whole"] else START
            entry[following["part"]] = states[this["part"]][begun], this["last_role"]

    def edits(table: pa.Table) -> pa.Table:
        table, kinds, first = _range(table)
        part = table["place"][0].as_py() >> RANGE_BITS
        state, role_before = entry.get(part, (START, None))
        found = Paths(kinds, first, after.get(part)).edits(state)
        roles = np.asarray(table["role"], int)
        before = np.append(-1 if role_before is None else role_before, roles[:-1])
        clash = ~np.any([(before == a) & (roles == b) for a, b in SOUND_PAIRS], axis=0)
        clash[first[1:] if role_before is not None else first] = False
        at, own = found["turn"], found["edit"] != turn_edits.INSERT
        return pa.table(
            {
                "conv_id": table["conv_id"].take(pa.array(first[found["dialogue"]])),
                "step": (part << RANGE_BITS) + np.arange(len(at)),
                "edit": pa.array(turn_edits.LETTERS[found["edit"]].tolist(), pa.string()),
                "cost": found["cost"],
                "given": pa.array([ROLES.get(r) for r in found["role"].tolist()], pa.string()),
                "clash": clash[at] & own,
                "place": pa.array(np.asarray(table["place"], np.int64)[at], mask=~own | (found["edit"] == turn_edits.DELETE)),
            }
        )

    schema = f"conv_id {conv_type}, step long, edit string, cost long, given string, clash boolean, place long"
    kept = rows.select("place", F.col("role").alias("_role"), F.col("text").alias("_text"))
    added = F.when(F.col("edit") == "I", "")
    return faults, by_range(faults).applyInArrow(edits, schema).join(kept, "place", "left").select(
        "conv_id", "step", "edit", "cost", F.coalesce("given", "_role").alias("role"), F.coalesce("_text", added).alias("text"), "clash"
    )


def _audits(edits: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256), hashing each dialogue while it streams by.

    A SHA-256 digest takes its text in order, so one task reads a whole
    dialogue, but never holds it.
    """
    conv_type = edits.schema["conv_id"].dataType.simpleString()
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, letters, digest, lines = None, [], None, 0
        done = lambda: {"conv_id": now, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}
        for batch in batches:
            out = []
            for conv, edit, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "line")), strict=True):
                if digest is None or conv != now:
                    if digest is not None:
                        out.append(done())
                    now, letters, digest, lines = conv, [], hashlib.sha256(), 0
                letters.append(edit)
                if text is not None:
                    digest.update(("\n" * (lines > 0) + text).encode())
                    lines += 1
            if out:
                yield pa.RecordBatch.from_pylist(out)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([done()])

    ordered = edits.select("conv_id", "step", "edit", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(run, f"conv_id {conv_type}, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id in ``conversations``: faults, cheapest edits and a digest of the repaired dialogue.

    ``gaps`` counts the missing turn numbers.  A conversation without turns
    has zeros, an empty audit and the digest of an empty text.
    """
    faults, edits = repair(turns)
    edits = Workspace(turns.sparkSession, "dialogue-edits").save("edits", edits)
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = faults.groupBy("conv_id").agg(gaps.alias("gaps"), fault("blank"), fault("duplicate"), fault("truncated"))
    costs = edits.groupBy("conv_id").agg(F.count_if("clash").alias("illegal"), F.sum("cost").alias("cost"))
    report = conversations.select("conv_id").where("conv_id is not null").distinct().join(counts, "conv_id", "left").join(costs, "conv_id", "left").join(_audits(edits), "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
