"""Repair of conversations whose messages are out of turn, empty, repeated or cut off.

A conversation should be an optional system message, then pairs of a user's and an assistant's message.
The cheapest edits that make it so are found by dynamic programming over four states: nothing yet,
after a system, a user's or an assistant's message. One message is a matrix of costs between the states, and a run of
messages that are equal in role and fault is a power of that matrix; powers of two are kept, so a long run costs as
many steps as its length has binary digits. The edits are then read off from the front, halving each run in the same way.

Only a few bytes of a message take part in that. The runs are collected where blocks of a conversation lie, and
the edits travel ahead of the texts, which pass by in order and are never held together.
A conversation's checksum needs all of its texts in one task, one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import settled, small_side

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = float("inf")
WHITE = " \t\n\v\f\r"
# Turns of a conversation whose runs are collected together.
BLOCK_TURNS = 10_000

# States: nothing yet, after a system, a user's, an assistant's message.
AFTER_ROLE = {"s": 1, "u": 2, "a": 3}
FOLLOWS = {"s": (0,), "u": (0, 1, 3), "a": (2,)}
# A message is its role's initial ("?" for any other) and its fault, as one letter each.
FINE, BLANK, DUPLICATE, CUT_OFF = ".", "b", "d", "t"

Costs = tuple[float, ...]


def _next_role(state: int) -> str:
    """The role that a message gets which is inserted or changed in ``state``."""
    return "assistant" if state == 2 else "user"


def _moves(state: int, symbol: str) -> Iterator[tuple[str, float, int]]:
    """Edits of one message in the order of their letters, with cost and next state."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED if fault == CUT_OFF else 0
    if role in FOLLOWS and state in FOLLOWS[role]:
        yield "K", extra, AFTER_ROLE[role]
    yield "R", REROLE + extra, AFTER_ROLE[_next_role(state)[0]]


def _inserted(state: int) -> int:
    return AFTER_ROLE[_next_role(state)[0]]


def _with_inserts(costs: list[float]) -> Costs:
    """Costs from each state when messages may be inserted first; four inserts visit every state."""
    for _ in range(4):
        costs = [min(c, INSERT + costs[_inserted(i)]) for i, c in enumerate(costs)]
    return tuple(costs)


# Costs from each state at the end: a conversation may be empty or end with an assistant's message.
END = _with_inserts([0, NEVER, NEVER, 0])


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs between the states over 2**exponent messages ``symbol``."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + b for a, b in zip(row, column, strict=True)) for column in zip(*half, strict=True)) for row in half)
    columns = []
    for target in range(4):
        columns.append(_with_inserts([min((cost for _, cost, to in _moves(i, symbol) if to == target), default=NEVER) for i in range(4)]))
    return tuple(zip(*columns, strict=True))


def _before(symbol: str, count: int, after: Costs) -> Costs:
    """Costs from each state in front of a run, given those behind it."""
    exponent = 0
    while count:
        if count & 1:
            after = tuple(min(a + b for a, b in zip(row, after, strict=True)) for row in _power(symbol, exponent))
        count, exponent = count >> 1, exponent + 1
    return after


@lru_cache(maxsize=20_000)
def _edits(symbol: str, count: int, state: int, after: Costs) -> tuple[str, int]:
    """The least letters of a cheapest way through a run, and the state behind it.

    ``after`` counts from its least cost, so the parts of a long run mostly meet the same values again.
    """
    if count > 1:
        half = 1 << ((count - 1).bit_length() - 1)
        first, state = _edits(symbol, half, state, _relative(_before(symbol, count - half, after)))
        second, state = _edits(symbol, count - half, state, after)
        return first + second, state
    left, letters = _before(symbol, 1, after), ""
    while True:
        moves = {letter: (cost + after[to], to) for letter, cost, to in _moves(state, symbol)}
        moves["I"] = INSERT + left[_inserted(state)], _inserted(state)
        letter = min(k for k, (cost, _) in moves.items() if cost == left[state])
        letters, state = letters + letter, moves[letter][1]
        if letter != "I":
            return letters, state


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=20_000)
def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``runs`` (symbol, count): Delete, Insert, Keep, Rerole.

    Of equally cheap ones, those whose letters come first in the alphabet.
    """
    behind = [END]
    for symbol, count in reversed(runs):
        behind.append(_before(symbol, count, behind[-1]))
    cost, letters, state = int(behind.pop()[0]), [], 0
    for symbol, count in runs:
        found, state = _edits(symbol, count, state, _relative(behind.pop()))
        letters.append(found)
    while END[state]:
        letters.append("I")
        state = _inserted(state)
    return cost, "".join(letters)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)


_LONG, _TEXT = pa.int64(), pa.string()
_BLOCK = pa.schema({"conv_id": _LONG, "block": _LONG, "symbols": pa.list_(_TEXT), "counts": pa.list_(_LONG), "first": _LONG, "last": _LONG, "turns": _LONG})
_BLOCK_DDL = "conv_id long, block long, symbols array<string>, counts array<long>, first long, last long, turns long"


def _joined(runs: Iterable[tuple[str, int]]) -> list[tuple[str, int]]:
    """Runs with neighbours of the same symbol made one."""
    return [(symbol, sum(n for _, n in same)) for symbol, same in groupby(runs, key=lambda r: r[0])]


def _symbols(rows: Iterable[tuple], turns: list[int]) -> Iterator[tuple[str, int]]:
    """Runs of a block's messages; ``turns`` gets its first and last turn and the number of its turns."""
    for _, _, turn, role, fault, copies, is_first in rows:
        if turn is not None and (not turns or turn != turns[1]):
            turns[:] = [turn, turn, 1] if not turns else [turns[0], turn, turns[2] + 1]
        whole = fault == BLANK or not is_first
        yield role + (fault if fault == BLANK or is_first else DUPLICATE), copies if whole else 1
        if not whole and copies > 1:
            yield role + DUPLICATE, copies - 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        for (conv_id, block), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            turns: list[int] = []
            runs = _joined(_symbols(rows, turns))
            yield conv_id, block, [s for s, _ in runs], [n for _, n in runs], *(turns or (None, None, 0))

    return _batches(found(), _BLOCK, 5_000)


REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"}
_REPORT = pa.schema({"conv_id": _LONG} | {k: _LONG if kind == "long" else _TEXT for k, kind in REPORT.items()})


def _report(conv_id: int | None, blocks: Iterable[tuple]) -> tuple:
    runs, first, last, turns = [], None, None, 0
    for _, _, symbols, counts, low, high, n in blocks:
        runs += zip(symbols, counts, strict=True)
        if low is not None:
            first, last, turns = low if first is None else first, high, turns + n
    runs = _joined(runs)
    cost, audit = cheapest_edits(tuple(runs))
    faults = [sum(n for symbol, n in runs if symbol[1] == fault) for fault in (BLANK, DUPLICATE, CUT_OFF)]
    pairs = zip(runs, runs[1:], strict=False)
    illegal = sum(n - 1 for _, n in runs) + sum(a[0] + b[0] not in ("su", "ua", "au") for (a, _), (b, _) in pairs)
    return conv_id, last - first + 1 - turns if turns else 0, *faults, illegal, cost, audit


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = (_report(conv_id, rows) for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]))
    return _batches(found, _REPORT, 5_000)


def _line() -> Column:
    """Names a message's role and text; messages of one turn are taken in its order."""
    return F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text"))


def _messages(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role, text)


def reports(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of (conv_id, turn, role, text), and the edits that mend it.

    Columns: ``conv_id``; ``gaps``, turns missing between the first and the last; numbers of ``blank``, ``duplicate`` and
    ``truncated`` messages (the first that applies counts) and of ``illegal`` neighbours; ``cost`` and ``audit``, the letters of the edits.
    Messages are taken by turn, nulls first; equal ones follow each other. A null role or text counts as empty, a null conv_id
    as one conversation. ``ids`` (conv_id) may name conversations of which nothing is left: they get zeros.
    """
    rows = _messages(conversations)
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), FINE).otherwise(CUT_OFF)
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*AFTER_ROLE), initial).otherwise("?")
    lines = rows.select("conv_id", "turn", _line().alias("line"), role.alias("initial"), fault.alias("fault"))
    lines = settled(lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = lines.groupBy(F.col("conv_id").alias("c"), F.col("line").alias("l")).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("earliest"))
    repeated = small_side(settled(repeated.filter("n > 1").drop("n")))
    lines = lines.join(repeated, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("line") == F.col("l")), "left")
    is_first = F.col("earliest").isNull() | (F.col("earliest") == place)
    block = F.floor(F.col("turn") / BLOCK_TURNS).alias("block")
    lines = lines.select("conv_id", block, "turn", "initial", "fault", "copies", is_first.alias("is_first"), "line")
    lines = lines.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "line").drop("line")
    blocks = lines.mapInArrow(_blocks, _BLOCK_DDL)
    if ids is not None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("block", "long"), ("first", "long"), ("last", "long"))]
        empty = ids.select(F.col("conv_id").cast("bigint").alias("conv_id"), *nothing).distinct()
        none = F.array()
        blocks = blocks.unionByName(empty.withColumns({"symbols": none.cast("array<string>"), "counts": none.cast("array<long>"), "turns": F.lit(0).cast("long")}))
    kinds = ", ".join(f"{name} {kind}" for name, kind in REPORT.items())
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_reports, f"conv_id long, {kinds}")


def _in_order(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's report, followed by its messages."""
    messages = _messages(conversations).withColumn("line", _line())
    return (
        found.unionByName(messages, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "line")
        .select("conv_id", *REPORT, "role", "text")
    )


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[tuple[str, str, str]]]]:
    """Each report with the edits, roles and texts of the repaired messages."""
    for _, group in groupby(rows, key=lambda r: r[0]):
        report = next(group)[:-2]

        def messages(audit: str = report[-1], group: Iterator[tuple] = group) -> Iterator[tuple[str, str, str]]:
            state = 0
            for edit in audit:
                role, text = ("", "") if edit == "I" else next(group)[-2:]
                if edit != "D":
                    role = role if edit == "K" else _next_role(state)
                    state = AFTER_ROLE[role[0]]
                    yield edit, role, text

        yield report, messages()


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired messages (conv_id, place from 0, edit, role, text) of ``conversations`` (conv_id, turn, role, text).

    ``edit`` is K for a message that stays, R for one with another role and I for a new, empty one.
    Nulls and ties are treated as in ``reports``; a conversation of which nothing stays has no row.
    """
    schema = pa.schema({"conv_id": _LONG, "place": _LONG, "edit": _TEXT, "role": _TEXT, "text": _TEXT})

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((report[0], place, *message) for report, kept in _repaired(_rows(batches)) for place, message in enumerate(kept))
        return _batches(found, schema, 200)

    return _in_order(conversations, reports(conversations)).mapInArrow(messages, "conv_id long, place long, edit string, role string, text string")


def repair_digests(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``reports`` with ``repaired_sha256``: the checksum of the repaired ``role:text``, joined by line breaks."""
    schema = _REPORT.append(pa.field("repaired_sha256", _TEXT))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for report, kept in _repaired(_rows(batches)):
                digest, joint = hashlib.sha256(), ""
                for _, role, text in kept:
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
                yield *report, digest.hexdigest()

        return _batches(found(), schema, 5_000)

    found = reports(conversations, ids)
    kinds = ", ".join(f"{name} {kind}" for name, kind in REPORT.items())
    return _in_order(conversations, found).mapInArrow(digests, f"conv_id long, {kinds}, repaired_sha256 string")
