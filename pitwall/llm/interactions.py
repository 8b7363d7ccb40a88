"""Audit of how quality filters interact.

Five filters fail documents for different reasons, and a document that one filter removes never
reaches the next. The audit tells, for every order of the filters, what each of them removes, what
it would have removed had it come first, and how much good or toxic text goes with it.

No order is run by itself. Every document failure is looked at once, documents are counted by the
combination of filters that they fail, and all orders follow from these few counts: what a set of
filters removes is the number of documents that fail any of the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

FILTERS = "ABCDE"
BITS = {name: 1 << i for i, name in enumerate(FILTERS)}
# A set of k filters precedes a given one in k! * (4 - k)! of the orders of five.
ORDERS_AFTER = [24, 6, 4, 6, 24]
# A text that more than one in so many rows share is compared in several parts.
HOT_SHARE = 1000
HOT_PARTS = 64


def own_failures() -> Column:
    """The bits of A to D that a row with ``text`` and its ``words`` fails.

    A: under 200 words; B: under half of the words are distinct; C: over 2 % capitals; D: a symbol."""
    size = F.size("words")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    failed = {"A": size < 200, "B": 100 * F.size(F.array_distinct("words")) < 50 * size,
              "C": 100 * capitals > 2 * F.length("text"), "D": F.col("text").rlike(r"[#$%&*|]")}
    return sum((F.when(test, BITS[name]).otherwise(0) for name, test in failed.items()), F.lit(0))


def later_copies(docs: DataFrame) -> DataFrame:
    """The rows (``doc_id``, ``text``, ``hash`` and others) whose text a row with a smaller id has as well.

    Only texts whose hash occurs twice are compared. The side of the smaller ids holds each text once,
    and texts that very many rows share are spread over ``HOT_PARTS`` parts."""
    rows = docs.where("doc_id is not null")
    counts = stored(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")), "text_hashes")
    total = counts.agg(F.sum("copies")).first()[0] or 0
    hot = [r.hash for r in counts.where(F.col("copies") * HOT_SHARE > total).where("copies > 1000").collect()]
    parts = F.when(F.col("hash").isin(hot), HOT_PARTS).otherwise(1)
    part = F.pmod(F.hash("doc_id"), parts).alias("part")
    every_part = F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    # Sorted and merged whatever its size, so that the work grows in step with the texts.
    repeated = counts.where("copies > 1").select("hash", every_part).hint("merge")
    copies = stored(rows.withColumn("part", part).join(repeated, ["hash", "part"]), "text_copies")
    first = (copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
             .select("hash", every_part, F.col("text").alias("same_text"), "first_id"))
    return copies.join(first, (copies.hash == first.hash) & (copies.part == first.part)
                       & (copies.text == first.same_text) & (first.first_id < copies.doc_id), "left_semi")


def failing_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``bits`` (filters failed) and ``rows`` of the documents that fail any filter."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source_part"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    split = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    alone = (texts.withColumn("words", split).withColumn("bits", own_failures()).where("bits > 0")
             .select("doc_id", "source_part", "hash", "bits", F.lit(1).alias("own"), F.lit(0).alias("copied")))
    copied = later_copies(texts).select("doc_id", "source_part", "hash", F.lit(BITS["E"]).alias("bits"),
                                        F.lit(0).alias("own"), F.lit(1).alias("copied"))
    # Rows that repeat an id and its text fail alike and stay counted one by one.
    return (alone.unionByName(copied).groupBy("doc_id", "source_part", "hash")
            .agg(F.bit_or("bits").alias("bits"), F.greatest(F.sum("own"), F.sum("copied")).alias("rows"))
            .select("doc_id", F.col("source_part").alias("part"), "bits", "rows"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the filters and step: what the filter of that step removes, and what is left.

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; further columns are not read. A null text counts as empty and a null source as the
    empty string. A document is a copy (filter E) when a smaller id has the same text; rows without an
    id are never copies, nor are rows that share their id. Of several labels of one id any counts. An
    empty table gives no rows. Texts of any length are read whole."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    none = F.lit(0)
    combinations = (failing_documents(docs).join(marks, "doc_id", "left").groupBy("part", "bits")
                    .agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.coalesce("good", none)).alias("good"),
                         F.sum(F.col("rows") * F.coalesce("toxic", none)).alias("toxic")))
    # What every set of filters removes together, at most 31 sets a source.
    chosen = F.explode(F.filter(F.sequence(F.lit(1), F.lit(31)), lambda s: s.bitwiseAND(F.col("bits")) != 0))
    removed = (combinations.select("part", chosen.alias("chosen"), "rows", "good", "toxic").groupBy("part", "chosen")
               .agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")]))
    weights, size = F.lit(ORDERS_AFTER), F.bit_count("chosen")
    shares = [F.sum(F.col("rows") * F.when(F.col("chosen").bitwiseAND(bit) != 0, F.get(weights, size - 1))
                    .otherwise(-F.get(weights, size))) for bit in BITS.values()]
    by_part = removed.groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("chosen", F.struct("rows", "good", "toxic")))).alias("gone"),
        F.array(*shares).alias("shares"))
    totals = docs.groupBy(F.coalesce("source", F.lit("")).alias("part")).agg(F.count(F.lit(1)).alias("total"))

    orders = F.explode(F.lit(permuted(FILTERS))).alias("filter_order")
    steps = (totals.join(by_part, "part", "left").select("*", orders)
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step"))
             .withColumn("name", F.expr("substring(filter_order, step, 1)"))
             .withColumn("number", F.expr(f"instr('{FILTERS}', name)"))
             .withColumn("own", F.expr("shiftleft(1, number - 1)"))
             .withColumn("before", sum((F.when(F.expr(f"instr(filter_order, '{name}') < step"), bit).otherwise(0)
                                        for name, bit in BITS.items()), F.lit(0))))

    def gone(filters: Column, what: str = "rows") -> Column:
        return F.coalesce(F.try_element_at("gone", filters).getField(what), F.lit(0).cast("long"))

    after = F.col("before") + F.col("own")

    def lost(what: str) -> Column:
        return gone(after, what) - gone(F.col("before"), what)

    return steps.select(
        "part", "filter_order", "step", (F.col("total") - gone(after)).alias("kept"), lost("rows").alias("removed"),
        (gone(F.col("own")) - lost("rows")).alias("redundant"),
        (gone(F.lit(31)) - gone(31 - F.col("own"))).alias("unique_fails"), lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.coalesce(F.get("shares", F.col("number") - 1), F.lit(0).cast("long")).alias("shapley"))


def permuted(items: str) -> list[str]:
    """All orders of the letters, alphabetically."""
    return [a + rest for a in items for rest in permuted(items.replace(a, ""))] or [""]


def document_filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents."""
    return filter_interactions(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/labels.parquet"))
