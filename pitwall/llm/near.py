"""Near-duplicate detection with HyperMinHash sketches.

A document is the set of its word shingles. Every shingle hash falls into one of 128
buckets, and a bucket stores its smallest value as a leading-zero count plus ten mantissa
bits, 16 bits in all. An empty bucket takes the smallest value of a hash function of its
own over the whole set, so two registers are equal with the probability of the sets'
similarity also for short texts. Four registers form a band; documents that share a band
are candidates (a pair at the threshold 0.8 shares none of the 32 bands with probability
5e-8). The share of equal registers, corrected for chance collisions, rules most false
candidates out, and full shingle sets confirm the rest.

Documents with equal sets are handled as one. The members of a band are compared with one
of them first, and only members that are not connected after that with each other. Where
those would still be many pairs, up to three more rounds compare with another member first
(as long as that finds links), so a large group of copies costs a number of comparisons in proportion to its size. The lowest
four mantissa bits of all registers travel with the members, so the estimate is part of the
join condition and dissimilar pairs are never written. So is a bound that never errs: a bitmap
holds for every set which of 1024 cells have an odd number of its hashes, and two bitmaps
differ in no more cells than the sets do in members. Of all bands that a pair shares only the
first one yields it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.tables import by_row, stored
from pitwall.llm.texts import LOWER, SpanHash, mix, signed, text_chunks, word_spans

REGISTERS = 128
BAND = 4
MANTISSA = 10
LOW_BITS = 4
PARITY_WORDS = 16
STAR_ROUNDS = 3
PAIRS_PER_MEMBER = 100
LEAST_GAIN = 0.01
FIRST_SHARED = "array_intersect(one.bands, other.bands)[0] = one.band"


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size``-word shingles in row order and each row's first one.

    ASCII capitals count as small letters. A row of fewer words has its whole word sequence as
    its only shingle, a row without words has none."""
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    words = SpanHash(SpanHash(LOWER[data])(starts, ends))
    row = np.repeat(np.arange(len(n_words)), n_words)
    at = np.arange(len(starts))
    end = np.minimum(at + size, first[1:][row])
    whole = (end - at == size) | (at == first[:-1][row])
    at, end, row = at[whole], end[whole], row[whole]
    found = words(at, end)
    keep = np.sort(np.unique(mix(found ^ mix(row.astype(np.uint64))), return_index=True)[1])
    return found[keep], np.searchsorted(row[keep], np.arange(len(n_words) + 1))


def compress(least: np.ndarray) -> np.ndarray:
    """Leading-zero count and mantissa of 57-bit values as 16-bit registers."""
    bits = (least + np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    return (bits - np.uint64(1023 << MANTISSA)).astype(np.uint16)


OWN_HASH = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) << np.uint64(20))


def sketches(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The registers of every row's shingle hashes (rows without shingles have meaningless ones)."""
    rows = len(first) - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    none = np.uint64((1 << 64) - 1)
    least = np.full(rows * REGISTERS, none)
    np.minimum.at(least, row * REGISTERS + (found % np.uint64(REGISTERS)).astype(np.int64), found >> np.uint64(7))
    least = least.reshape(rows, REGISTERS)
    for r in np.flatnonzero((least == none).any(axis=1) & (np.diff(first) > 0)):
        empty = np.flatnonzero(least[r] == none)
        own = found[first[r]:first[r + 1]]
        step = max(1, (1 << 20) // len(own))
        for i in range(0, len(empty), step):
            part = empty[i:i + step]
            least[r, part] = mix(own[None, :] ^ OWN_HASH[part, None]).min(axis=1) >> np.uint64(7)
    least[least == none] = 0
    return compress(least)


def low_bits(registers: np.ndarray) -> np.ndarray:
    """The lowest mantissa bits of each row's registers: two integers hold one bit of all registers."""
    planes = [np.packbits((registers >> bit & 1).astype(bool), axis=1).view(np.int64) for bit in range(LOW_BITS)]
    return np.concatenate(planes, axis=1)


def parities(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A bitmap per row: the cells that an odd number of the row's shingle hashes fall into."""
    words = np.zeros((len(first) - 1) * PARITY_WORDS, np.uint64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cell = mix(found)
    np.bitwise_xor.at(words, row * PARITY_WORDS + (cell >> np.uint64(6)).astype(np.int64) % PARITY_WORDS,
                      np.uint64(1) << (cell & np.uint64(63)))
    return signed(words).reshape(-1, PARITY_WORDS)


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the shingle set, its bands, the registers' low bits and the parities."""
    def lists(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            found, first = shingles(data, offsets, size)
            digest = []
            for seed in (3, 5):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found * np.uint64(seed)))])
                digest.append(pa.array(signed(total[first[1:]] - total[first[:-1]])))
            registers = sketches(found, first)
            bands = signed(mix(registers.view(np.uint64) ^ OWN_HASH[:REGISTERS // BAND]))
            yield pa.record_batch([part.column(0), pa.array(np.diff(first)), *digest, lists(bands), lists(low_bits(registers)),
                                   lists(parities(found, first))],
                                  names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_a long, set_b long, "
             "bands array<long>, bits array<long>, parity array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the sorted 64-bit hashes of its shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            found, first = shingles(data, offsets, size)
            sets = [np.sort(found[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([part.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, shingles binary")


def likely_similar(percent: int) -> str:
    """Join condition on the rows ``one`` and ``other``: their sets can reach the threshold.

    The sizes have to allow it, and the estimated similarity must not be five standard errors below it.
    Low bits of registers with different minima are equal by chance once in 2 ** LOW_BITS cases; the
    share of equal registers expected at the threshold is corrected for that. Sets at the threshold differ
    in at most (1 - t) / (1 + t) of their summed sizes, which their parities cannot exceed."""
    share = percent / 100 + (1 - percent / 100) / 2 ** LOW_BITS
    floor = share - 5 * (share * (1 - share) / REGISTERS) ** 0.5
    differing = " + ".join(
        "bit_count(" + " | ".join(f"(one.bits[{i}] ^ other.bits[{i}])" for i in range(half, 2 * LOW_BITS, 2)) + ")"
        for half in (0, 1))
    odd = " + ".join(f"bit_count(one.parity[{i}] ^ other.parity[{i}])" for i in range(PARITY_WORDS))
    return (f"100 * least(one.n_shingles, other.n_shingles) >= {percent} * greatest(one.n_shingles, other.n_shingles)"
            f" and {differing} <= {int(REGISTERS * (1 - floor))}"
            f" and {100 + percent} * ({odd}) <= {100 - percent} * (one.n_shingles + other.n_shingles)")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= percent * union on full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                merged = np.sort(np.concatenate([x, y]))
                common = int((merged[1:] == merged[:-1]).sum())
                good.append(100 * common >= percent * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda id_name, name: sets.select(F.col("doc_id").alias(id_name), F.col("shingles").alias(name))
    kind = pairs.schema["a"].dataType.simpleString()
    return (pairs.join(side("b", "right"), "b").join(side("a", "left"), "a")
            .select("a", "b", "left", "right").mapInArrow(run, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their shingle sets is at least ``percent``
    hundredths; ``component_id`` is the smallest id reachable over links, and the document with
    that id is kept. Documents without words (null, empty or blank texts) are linked with nothing
    and kept. Rows with a repeated or null id are documents of their own, a null id being the largest.
    An empty table gives an empty result and further columns are not read. One step holds a whole text
    and its shingles, about forty times its length."""
    return by_row(docs.select("doc_id", "text"), lambda rows: _near_duplicates(rows, shingle_words, percent), ["component_id"])


def _near_duplicates(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` of rows whose ids are unique."""
    sketched = stored(sketch_documents(docs, shingle_words), "sketches")
    classes = stored(sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits", "parity"))), "equal_sets")
    heads = classes.drop("set_a", "set_b")
    bands = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bands.join(shared.drop("n"), "band").join(heads, "doc_id"), "band_members")
    sets = stored(shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id"), shingle_words),
                  "shingle_sets")

    def linked(one: DataFrame, other: DataFrame, condition: str) -> DataFrame:
        """The confirmed links between rows of one band that meet the condition."""
        pairs = (one.alias("one").join(other.alias("other"), F.expr(
                     f"one.band = other.band and {condition} and {likely_similar(percent)}"))
                 .select(F.expr("least(one.doc_id, other.doc_id)").alias("a"),
                         F.expr("greatest(one.doc_id, other.doc_id)").alias("b")))
        return stored(confirmed(pairs if FIRST_SHARED in condition else pairs.distinct(), sets, percent), "near_links")

    links = linked(members, members.where("doc_id = centre"), "one.doc_id != other.doc_id")
    parts, found = stored(connected_components(links), "components"), links.count()
    for step in range(STAR_ROUNDS + 1):
        placed = (members.drop("centre").join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")))
        split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.min_by("doc_id", F.xxhash64("doc_id", F.lit(step))).alias("centre"),
                                           F.count(F.lit(1)).cast("double").alias("n")).where("low != high")
        placed = stored(placed.join(split.select("band", "centre", "n"), "band"), "split_bands")
        rows, all_pairs = placed.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not rows:
            break
        last = step == STAR_ROUNDS or all_pairs <= PAIRS_PER_MEMBER * rows or found < rows * LEAST_GAIN
        more = (linked(placed, placed, f"one.component < other.component and {FIRST_SHARED}") if last else
                linked(placed, placed.where("doc_id = centre"), "one.component != other.component"))
        found = more.count()
        if found:
            links = links.unionByName(more)
            parts = stored(connected_components(links), "components")
        if last:
            break

    classes = (classes.select("set_a", "set_b", F.col("doc_id").alias("id")).join(parts, "id", "left")
               .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")))
    found = (sketched.select("doc_id", "n_shingles", "set_a", "set_b").where("n_shingles > 0").join(classes, ["set_a", "set_b"])
             .select("doc_id", "n_shingles", "component_id"))
    alone = sketched.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.expr("doc_id = component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)
