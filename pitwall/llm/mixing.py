"""Mixing document sources to target weights.

The words of each source, in a fixed order of its documents, are packed into blocks of equal
length. The mix is a sequence of slots, cut into output shards. One pseudorandom permutation of
all slots deals every shard its number of blocks per source, a multinomial draw without
replacement, so that the totals meet the targets. A source's own permutation turns each draw
into a block index, and the blocks are joined by that index. A source whose target exceeds its
size is passed through again from the start, so no block is used more often than
``ceil(target / size)`` times. All of it depends on ids and the seed only: reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import by_row, free_name, stored
from pitwall.llm.texts import mix, text_chunks, word_spans

BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
ORDER_GROUPS = 1024


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The images of ``index`` under pseudorandom permutations of 0 .. ``size`` - 1, one for each seed.

    A four-round Feistel network permutes the next power of four; values outside go through it
    again until they fall inside."""
    index, size, seed = (np.broadcast_to(np.asarray(x), np.shape(index)).astype(np.uint64) for x in (index, size, seed))
    half = np.ceil(np.log2(np.maximum(size, 2).astype(float) + 1) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        high, low = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(4):
            high, low = low, high ^ (mix(low + (seed[todo] << np.uint64(3)) + np.uint64(step)) & mask[todo])
        out[todo] = (high << half[todo]) | low
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def reshared_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what exceeds that is shared anew."""
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        above = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in above or open_:
            targets[i] = float(most * sizes[i]) if above else weights[i] * unit
        open_ = [i for i in open_ if above and i not in above]
    return targets


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the text (null: none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            size = np.diff(word_spans(data, offsets)[2])
            yield pa.record_batch([part.column(0), part.column(1), pa.array(size)], names=["doc_id", "source", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "text").mapInArrow(run, f"doc_id {kind}, source string, size long")


def placed_documents(sized: DataFrame) -> DataFrame:
    """Adds ``start``, the number of words before each document in its source's order.

    Documents are dealt to groups by a hash of their id; sums per group give each group's start,
    so no source is ever ordered in one piece."""
    sized = sized.withColumn("part", F.expr(f"pmod(xxhash64(doc_id), {ORDER_GROUPS})"))
    before = Window.partitionBy("rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (sized.groupBy("rank", "part").agg(F.sum("size").alias("words"))
            .select("rank", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")))
    inside = Window.partitionBy("rank", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(sums, ["rank", "part"])
            .withColumn("start", F.col("base") + F.col("inside")).drop("part", "base", "inside"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             block_words: int = BLOCK_WORDS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """The documents with their source's target, and the pieces of them that the mix takes.

    Sources in code-point order, null last, have the weights in turn, repeating. Together they
    get ``share`` times all words, none more than ``most`` (a whole number) times its own. The
    first table has ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``start``; the
    second ``shard``, ``slot``, ``pass``, ``doc_id``, ``start`` (of the document), ``first_word`` (in the
    document) and ``words``. Texts without words have no pieces."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = stored(word_counts(docs), "word_counts")
    sources = sorted(((r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    if not sources:
        return (spark.createDataFrame([], f"doc_id {kind}, source string, size long, source_size long, target double, start long"),
                spark.createDataFrame([], f"shard long, slot long, pass long, doc_id {kind}, start long, first_word long, words long"))
    sizes = np.array([size for _, size in sources], dtype=np.int64)
    targets = reshared_targets(sizes.tolist(), [weights[i % len(weights)] for i in range(len(sources))],
                               share * int(sizes.sum()), most)
    table = spark.createDataFrame([(i, name, int(size), float(target)) for i, ((name, size), target)
                                   in enumerate(zip(sources, targets, strict=True))],
                                  "rank int, name string, source_size long, target double")
    placed = stored(placed_documents(sized.join(F.broadcast(table), F.expr("source <=> name")).drop("name")),
                    "placed_documents")

    blocks = -(-sizes // block_words)
    draws = np.minimum(np.rint(np.array(targets) / np.maximum(sizes, 1) * blocks), most * blocks).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(draws)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            place = permuted(slot, bounds[-1], seed)
            rank = np.searchsorted(bounds, place, side="right") - 1
            draw = place - bounds[rank]
            block = permuted(draw % blocks[rank], blocks[rank], seed + 1 + rank)
            yield pa.record_batch([pa.array(x) for x in (slot // SHARD_BLOCKS, slot, draw // blocks[rank],
                                                         rank.astype(np.int32), block)],
                                  names=["shard", "slot", "pass", "rank", "block"])

    slots = spark.range(int(bounds[-1])).mapInArrow(deal, "shard long, slot long, pass long, rank int, block long")
    last = F.col("start") + F.col("size")
    spread = (placed.where("size > 0").select("doc_id", "rank", "start", "size", F.explode(F.sequence(
        F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))).alias("block")))
    begin = F.greatest("start", F.col("block") * block_words)
    pieces = (slots.join(spread, ["rank", "block"])
              .select("shard", "slot", "pass", "doc_id", "start", (begin - F.col("start")).alias("first_word"),
                      (F.least(last, (F.col("block") + 1) * block_words) - begin).alias("words")))
    return placed.drop("rank"), pieces


def mixed_amounts(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``size``, ``source_size``, ``target`` of its source, and ``taken``, the words that the mix takes.

    Null texts count as empty and take part with nothing; repeated rows are documents of their own
    and a null id is kept. An empty table gives an empty result; further columns are not read."""
    placed, pieces = plan_mix(docs, **options)
    taken = pieces.groupBy("doc_id", "start").agg(F.sum("words").alias("taken"))
    one = placed.where("size > 0").alias("d").join(
        taken.alias("t"), F.expr("d.doc_id <=> t.doc_id and d.start = t.start"), "left")
    fields = ("doc_id", "size", "source_size", "target")
    return (one.select(*[f"d.{f}" for f in fields], F.coalesce("taken", F.lit(0)).alias("taken"))
            .unionByName(placed.where("size = 0").select(*fields, F.lit(0).cast("long").alias("taken"))))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: what it takes of a text in each pass, with the columns of ``docs``.

    A text taken whole stays as it is; of others the taken runs of words remain, with the white
    space between their words, joined by line breaks. A document taken twice gives two rows.
    ``n_chars``, where present, is counted anew. Rows with a repeated or null id are documents of
    their own, and an empty table gives an empty result."""
    return by_row(docs, lambda rows: _mixed(rows, **options))


def _mixed(docs: DataFrame, **options) -> DataFrame:
    """``mixed_documents`` of rows whose ids are unique."""
    _, pieces = plan_mix(docs, **options)
    taken = free_name("runs", docs.columns)
    runs = pieces.groupBy("doc_id", "pass").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias(taken))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            starts, ends, first = word_spans(data, offsets)
            texts = []
            for row, runs in enumerate(part.column(taken).to_pylist()):
                own = []
                for run in runs:
                    begin, end = run["first_word"], run["first_word"] + run["words"]
                    if own and own[-1][1] == begin:
                        begin = own.pop()[0]
                    own.append((begin, end))
                if own == [(0, first[row + 1] - first[row])]:
                    texts.append(data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8"))
                else:
                    texts.append("\n".join(data[starts[first[row] + a]:ends[first[row] + b - 1]].tobytes().decode("utf-8")
                                           for a, b in own))
            yield pa.record_batch([pa.array(texts, pa.string()) if n == "text" else part.column(n) for n in names],
                                  names=names)

    names = docs.columns
    joined = docs.join(runs.drop("pass"), "doc_id").select(*names, taken)
    out = joined.mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else out


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all documents takes of each of them."""
    return mixed_amounts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
