"""Repeated sequences across a corpus, found through content-defined blocks.

A text is a sequence of units (words or bytes). A window is ``length`` consecutive units; the
smallest hash among its short runs of units is its anchor, which depends on the window's content
alone. Neighbouring windows with the same anchor form a block, so every text is a chain of blocks
and equal windows always lie in blocks with the same anchor.

* Blocks with the same anchor and the same content are copies: every later one refers to the
  first as a whole. Long repeated passages consist of such blocks and cost one row per block.
* Only at the ends of a repeated passage blocks share an anchor but differ in content. These few
  blocks are brought together by anchor and their windows compared one by one. An anchor with more
  of them than one task should hold passes its windows on to a comparison spread by window.

Windows of bytes are compared through a Burrows-Wheeler transform of the blocks brought together;
blocks, windows of words and windows spread over tasks by two 64-bit hashes. Copies inside one batch are settled in the task that reads it,
so a passage that a large share of the documents holds reaches a shuffle once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.texts import SpanHash, mix, signed, text_chunks
from pitwall.llm.transform import equal_windows

Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""From a text buffer and its row offsets to unit values and the offset of each row's first unit."""


EMPTY = np.zeros(0, np.uint8), np.zeros(1, np.int64)
# Comparing this much needs about 250 MB in a task.
HELD_BYTES = 12 << 20
PIECES = 2000
# A transform needs about 70 times its bytes. Blocks of one anchor beyond this are compared by hashes.
TRANSFORM_BYTES = 3 << 20


class Windows(NamedTuple):
    """``units`` reads a text, ``length`` is the window, ``gram`` the run of units hashed for anchors."""

    units: Units
    length: int
    gram: int


def smallest_in(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys."""
    size = 1
    while size * 2 <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:len(keys) - (width - size)], keys[width - size:])


def blocks(values: np.ndarray, first: np.ndarray, kind: Windows) -> tuple[np.ndarray, ...]:
    """Row, start in the row, number of windows, anchor and content hash of every block."""
    length, gram = kind.length, kind.gram
    last = np.repeat(first[1:], np.diff(first)) - length
    starts = np.flatnonzero(np.arange(len(values)) <= last)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    span = SpanHash(values)
    at = np.arange(len(values) - gram + 1)
    grams = span(at, at + gram)
    low = np.uint64(0xFFFFFFFF)
    anchor = (smallest_in((grams & ~low) | at.astype(np.uint64), length - gram + 1)[starts] & low).astype(np.int64)
    fresh = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    count = np.diff(np.append(fresh, len(starts)))
    begin, anchor = starts[fresh], anchor[fresh]
    content = mix(SpanHash(values, 2)(begin, begin + count - 1 + length) + (anchor - begin).astype(np.uint64))
    row = np.searchsorted(first, begin, side="right") - 1
    return row, begin - first[row], count, grams[anchor], content


def not_first(ids: np.ndarray, starts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether an entry with the same keys has a smaller (id, start) in this batch."""
    order = np.lexsort((starts, ids, *keys))
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    head = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0)) if len(order) else order
    first = order[head]
    out = np.zeros(len(order), bool)
    out[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return out


SPANS = "start int, windows int"


def read_blocks(docs: DataFrame, kind: Windows) -> DataFrame:
    """The blocks of all documents; ``copied`` ones have an earlier copy in their own batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            row, start, count, anchor, content = blocks(*kind.units(data, offsets), kind)
            ids = part.column(0).to_numpy()[row]
            copied = not_first(ids, start, anchor, content)
            anchor = np.where(copied, mix(content ^ mix(ids.astype(np.uint64) + start.astype(np.uint64))), anchor)
            yield pa.record_batch([pa.array(ids), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                                   pa.array(signed(anchor)), pa.array(signed(content)), pa.array(copied)],
                                  names=["doc_id", "start", "windows", "anchor", "content", "copied"])

    return docs.mapInArrow(run, f"doc_id long, {SPANS}, anchor long, content long, copied boolean")


def read_pieces(marked: DataFrame, kind: Windows) -> DataFrame:
    """The unit values of the blocks given for each text (``spans``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            values, first = kind.units(data, offsets)
            spans = part.column("spans")
            inner, row = spans.flatten(), np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
            begin = first[row] + inner.field("start").to_numpy()
            end = begin + inner.field("windows").to_numpy() - 1 + kind.length
            pieces = [values[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            yield pa.record_batch([inner.field("anchor"), pa.array(part.column("doc_id").to_numpy()[row]),
                                   inner.field("start"), pa.array(pieces, pa.binary())],
                                  names=["anchor", "doc_id", "start", "piece"])

    return marked.select("doc_id", "text", "spans").mapInArrow(
        run, "anchor long, doc_id long, start int, piece binary")


def piece_windows(table: pa.Table, length: int, dtype: type, transform: bool = False) -> tuple[np.ndarray, ...]:
    """Id and start of every window of the pieces, then what tells its content.

    That is two hashes, or with ``transform`` (for bytes) one number, which holds within ``table`` only."""
    sizes = pc.binary_length(table.column("piece")).to_numpy() // np.dtype(dtype).itemsize
    values = np.frombuffer(b"".join(table.column("piece").to_pylist()), dtype)
    ends = np.cumsum(sizes)
    count = sizes - length + 1
    piece = np.repeat(np.arange(len(sizes)), count)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    at = (ends - sizes)[piece] + inner
    content = ([equal_windows(values, sizes, length)[at]] if transform else
               [SpanHash(values, seed)(at, at + length) for seed in (1, 2)])
    return table.column("doc_id").to_numpy()[piece], table.column("start").to_numpy()[piece] + inner, *content


def by_anchor(table: pa.Table, limit: int) -> Iterator[pa.Table]:
    """Slices of pieces sorted by anchor, which keep each anchor whole and hold up to ``limit`` bytes of
    pieces where an anchor alone has no more."""
    anchors, sizes = table.column("anchor").to_numpy(), pc.binary_length(table.column("piece")).to_numpy()
    heads = np.append(np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])), len(anchors))
    before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[heads]
    first = 0
    while first < len(heads) - 1:
        last = max(first + 1, int(np.searchsorted(before, before[first] + limit, side="right")) - 1)
        yield table.slice(heads[first], heads[last] - heads[first])
        first = last


def settle(pieces: DataFrame, kind: Windows, limit: int = HELD_BYTES, transform_limit: int = TRANSFORM_BYTES) -> DataFrame:
    """Repeated windows among pieces with the same anchor.

    Rows with ``open`` false are repeated ones (``windows`` from ``start`` on). Anchors with pieces of
    more than ``limit`` bytes give all their windows as open rows with their hashes instead. Of bytes, up to
    ``transform_limit`` at a time are compared through a transform."""
    dtype = np.uint8 if kind.units(*EMPTY)[0].dtype == np.uint8 else np.uint64

    def rows(ids, start, windows, one, two, unsettled):
        return pa.record_batch([pa.array(ids), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                                pa.array(signed(one)), pa.array(signed(two)), pa.array(np.full(len(ids), unsettled))],
                               names=["doc_id", "start", "windows", "one", "two", "open"])

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for part in by_anchor(table, transform_limit) if dtype == np.uint8 else [table]:
            yield compare_part(part)

    def compare_part(table: pa.Table) -> pa.RecordBatch:
        small = dtype == np.uint8 and pc.sum(pc.binary_length(table.column("piece"))).as_py() <= transform_limit
        ids, start, *content = piece_windows(table, kind.length, dtype, transform=small)
        again = not_first(ids, start, *content)
        ids, start = ids[again], start[again]
        new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + 1)])[:len(ids)])
        none = np.zeros(len(new), np.uint64)
        return rows(ids[new], start[new], np.diff(np.append(new, len(ids))), none, none, False)

    def pass_on(table: pa.Table) -> pa.RecordBatch:
        ids, start, one, two = piece_windows(table, kind.length, dtype)
        return rows(ids, start, np.ones(len(ids)), one, two, True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, PIECES):
                part = pa.Table.from_batches([batch.slice(first, PIECES)])
                held = part if held is None else pa.concat_tables([held, part])
                anchors = held.column("anchor").to_numpy()
                if large is not None:
                    own = int(np.searchsorted(anchors, large, side="right"))
                    if own:
                        yield pass_on(held.slice(0, own))
                    held, anchors = held.slice(own), anchors[own:]
                    large = large if not len(anchors) else None
                if held.num_rows and held.get_total_buffer_size() > limit:
                    whole = int(np.searchsorted(anchors, anchors[-1]))
                    if whole:
                        yield from compare(held.slice(0, whole))
                        held = pa.concat_tables([held.slice(whole)]).combine_chunks().take(
                            pa.array(np.arange(held.num_rows - whole)))
                    else:
                        large = anchors[-1]
                        yield pass_on(held)
                        held = held.slice(0, 0)
        if held is not None and held.num_rows:
            yield from compare(held)

    return (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "doc_id long, start int, windows int, one long, two long, open boolean"))


def repeated_spans(docs: DataFrame, kind: Windows) -> DataFrame:
    """``doc_id`` and ``spans`` (start and number of windows) of the windows that also start earlier.

    Earlier means a smaller id, or an earlier start in the same document. ``docs`` has ``doc_id``
    (long, not null) and ``text``."""
    place = F.struct("doc_id", "start")
    same = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    alike = Window.partitionBy("anchor")
    found = (read_blocks(docs, kind).repartition("anchor")
             .withColumn("copied", F.col("copied") | (F.first(place).over(same) != place))
             .withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
             .where("copied or mixed").select("doc_id", "start", "windows", "copied", "anchor"))
    found = stored(found, "repeated_blocks")
    edges = found.where("not copied").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("spans"))
    settled = stored(settle(read_pieces(docs.join(edges, "doc_id"), kind), kind),
                     "repeated_windows")
    equal = Window.partitionBy("one", "two").orderBy("doc_id", "start")
    single = (settled.where("open").withColumn("first", F.first(place).over(equal)).where(F.col("first") != place)
              .select("doc_id", "start", "windows"))
    return (found.where("copied").select("doc_id", "start", "windows")
            .unionByName(settled.where("not open").select("doc_id", "start", "windows")).unionByName(single)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))


def covered(spans: pa.ListArray, first: np.ndarray, length: int) -> np.ndarray:
    """Whether each unit lies in a window of its row's spans (a null list has none)."""
    change = np.zeros(first[-1] + 1, np.int32)
    inner = spans.flatten()
    row = np.repeat(np.arange(len(spans)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    start = first[row] + inner.field("start").to_numpy()
    np.add.at(change, start, 1)
    np.subtract.at(change, start + inner.field("windows").to_numpy() - 1 + length, 1)
    return np.cumsum(change[:-1]) > 0
