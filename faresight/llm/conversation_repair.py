"""Repair the structure of conversations: turns that are missing, repeated, blank or in the wrong role.

A sound conversation may open with a system turn, and then users and assistants take turns until an
assistant ends it. The turns are aligned to such role sequences of every length that can still
win (Wagner-Fischer), in a band as wide as the best cost so far allows (Ukkonen). The cheapest edits
are the audit of a conversation, one letter each; the repaired turns follow from it.

Long conversations are aligned in stretches of a few turns, for every state of the role sequence
in which a stretch can begin. The stretches are then put together, so time and memory grow with the
number of turns only. Texts stream through in order and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.frames import WorkTables

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: First faults of a turn, as written into its code after the initial of its role.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

#: Neighbours that a sound conversation can have, by the initials of their roles.
LEGAL = {"su", "ua", "au"}

#: Turns in one stretch of a long conversation.
STRETCH = 16

#: States of a role sequence: nothing yet, only a system turn, after a user, after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)


def targets(state: int, length: int) -> list[tuple[str, int]]:
    """The role sequences of that length that may follow a state, as initials, and the states they lead to."""
    if not length:
        return [("", state)]
    pairs = "au" if state == USER else "ua"
    found = [(pairs * length)[:length]]
    if state == NOTHING:
        found.append(("s" + found[0])[:length])
    return [(t, {"s": SYSTEM, "u": USER, "a": ASSISTANT}[t[-1]]) for t in found]


def apart(rows: int, places: int) -> int:
    """The least cost of aligning so many turns to so many places."""
    return DELETE_COST * (rows - places) if rows > places else INSERT_COST * (places - rows)


def align(codes: tuple[str, ...], target: str, most: int) -> tuple[int, str] | None:
    """Cost and first audit of the cheapest edits that turn ``codes`` into ``target``, if they cost ``most`` at most."""
    n, m = len(codes), len(target)
    alive = [0, *accumulate(c[-1] not in (BLANK, DUPLICATE) for c in codes)]
    spare = most - DELETE_COST * (n - alive[n])
    none = most + 1
    costs = [[none] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        row, below = costs[i], costs[i + 1]
        for j in range(m, -1, -1):
            if apart(alive[i], j) + apart(alive[n] - alive[i], m - j) > spare:
                continue  # outside the band: no way through here can win
            row[j] = 0 if i == n and j == m else min(cost for cost, _, _, _ in moves(codes, target, i, j, row, below, none))
    if costs[0][0] > most:
        return None
    i = j = 0
    audit = []
    while (i, j) != (n, m):
        _, letter, i, j = min(moves(codes, target, i, j, costs[i], costs[i + 1], none))
        audit.append(letter)
    return costs[0][0], "".join(audit)


def moves(codes, target, i: int, j: int, row: list[int], below: list[int], none: int) -> list[tuple[int, str, int, int]]:
    """What can be done next: the cost to the end, the edit, and where it leads."""
    found = [(none, "~", len(codes), len(target))]
    if i < len(codes):
        role, fault = codes[i][:-1], codes[i][-1]
        found.append((below[j] + DELETE_COST, DELETE, i + 1, j))
        if j < len(target) and fault not in (BLANK, DUPLICATE):
            rest = below[j + 1] + (TRUNCATED_COST if fault == TRUNCATED else 0)
            if role == target[j]:
                found.append((rest, KEEP, i + 1, j + 1))
            elif target[j] != "s":
                found.append((rest + REROLE_COST, REROLE, i + 1, j + 1))
    if j < len(target) and target[j] != "s":
        found.append((row[j + 1] + INSERT_COST, INSERT, i, j + 1))
    return found


@lru_cache(maxsize=50_000)
def align_stretch(codes: tuple[str, ...], state: int) -> dict[int, tuple[int, str]]:
    """For each state in which a stretch can end: the least cost and its first audit, over all lengths."""
    alive = sum(c[-1] not in (BLANK, DUPLICATE) for c in codes)
    forced = DELETE_COST * (len(codes) - alive)
    best: dict[int, tuple[int, str]] = {}
    worst = forced + DELETE_COST * alive + INSERT_COST * 3 + TRUNCATED_COST * alive
    for length in sorted(range(2 * len(codes) + 4), key=lambda m: apart(alive, m)):
        for target, end in targets(state, length):
            most = best[end][0] if end in best else worst
            if forced + apart(alive, length) <= most and (found := align(codes, target, most)):
                best[end] = min(found, best.get(end, found))
    return best


def cheapest_repair(codes: list[str]) -> tuple[int, str]:
    """The least cost of a whole conversation, and the first audit in ASCII order that has it."""
    reached = {NOTHING: (0, "")}
    for at in range(0, len(codes), STRETCH):
        ways = [
            (end, (cost + more, audit + further))
            for state, (cost, audit) in reached.items()
            for end, (more, further) in align_stretch(tuple(codes[at : at + STRETCH]), state).items()]
        reached = {end: min(way for e, way in ways if e == end) for end, _ in ways}
    return min(reached[end] for end in (NOTHING, ASSISTANT) if end in reached)


#: The order of turns. Turns without a number come first; equal turns of one number stand together.
ORDER = ("conv_id", "kind", "turn", "role", "digest", "copy")


def coded_turns(turns: DataFrame) -> DataFrame:
    """Turns with their order columns and ``code``: the initial of the role, then the first fault."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("digest", F.md5("text"))
    # Numbered by groups of equal turns; a group is large only where one conversation repeats one text.
    rows = rows.withColumn("copy", F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn)"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    return rows.withColumn("code", F.concat(F.substring("role", 1, 1), fault))


def in_order(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions(*ORDER)


def audit_conversations(coded: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation in ``conv_ids``, also of those without turns."""
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in names])

    def sum_up(conv_id: int | None, numbers: list[int], codes: list[str]) -> tuple:
        initials = [c[:-1] for c in codes]
        count = lambda fault: sum(c[-1] == fault for c in codes)
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        return conv_id, gaps, count(BLANK), count(DUPLICATE), count(TRUNCATED), illegal, *cheapest_repair(codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, numbers, codes, started = None, [], [], False
        for batch in batches:
            done = []
            for conv_id, turn, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code"))):
                if not started or conv_id != now:
                    if started:
                        done.append(sum_up(now, numbers, codes))
                    now, numbers, codes, started = conv_id, [], [], True
                if code is None:
                    continue
                codes.append(code)
                if turn is not None:  # first and last number, and how many different ones
                    numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if started:
            last = zip(*[sum_up(now, numbers, codes)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(last, schema)], schema=schema)

    ids = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("kind")).distinct()
    rows = ids.unionByName(coded.drop("text"), allowMissingColumns=True)
    return in_order(rows).select("conv_id", "turn", "code").mapInArrow(
        run, ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in names))


def repaired_turns(coded: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after repair, in order within each partition: ``conv_id``, ``place``, ``role``, ``text``, ``edit``.

    Every conversation lies in one partition. Inserted turns have no text yet.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    class Conversation:
        def __init__(self, conv_id: int | None, audit: str):
            self.conv_id, self.audit, self.at, self.place, self.spoken = conv_id, audit, 0, 0, 0

        def write(self, edit: str, role: str, text: str) -> tuple:
            role = role if edit == KEEP else ("user", "assistant")[self.spoken % 2]
            self.spoken += role[:1] != "s"
            self.place += 1
            return self.conv_id, self.place - 1, role, text, edit

        def inserted(self) -> Iterator[tuple]:
            while self.audit[self.at : self.at + 1] == INSERT:
                self.at += 1
                yield self.write(INSERT, "", "")

        def turn(self, role: str, text: str) -> Iterator[tuple]:
            edit, self.at = self.audit[self.at], self.at + 1
            if edit != DELETE:
                yield self.write(edit, role, text)
            yield from self.inserted()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if audit is not None:
                    now = Conversation(conv_id, audit)
                    done += now.inserted()
                else:
                    done += now.turn(role, text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    rows = audits.select("conv_id", F.lit(0).alias("kind"), "audit").unionByName(coded.drop("code"), allowMissingColumns=True)
    return in_order(rows).select("conv_id", "audit", "role", "text").mapInArrow(
        run, "conv_id long, place long, role string, text string, edit string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and a digest of its turns, written ``role:text`` and joined by newlines, read as they stream in."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_pydict({"conv_id": [now], "repaired_sha256": [digest.hexdigest()]}, schema)

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each conversation in ``conv_ids``: its faults, the cheapest repair, and a digest of the result.

    Every turn has at most one fault: blank, else duplicate (role and text came earlier), else
    truncated (no closing mark at its end). ``gaps`` are missing turn numbers, ``illegal`` neighbours
    whose roles can't follow each other. Null roles and texts are empty; turns without a
    number come first and open no gap. Conversations without turns have zeros and an empty audit.
    """
    coded = coded_turns(turns)
    audits = WorkTables(turns.sparkSession, "conversation-repair").store(audit_conversations(coded, conv_ids))
    digests = digest_turns(repaired_turns(coded, audits)).withColumnRenamed("conv_id", "of")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
