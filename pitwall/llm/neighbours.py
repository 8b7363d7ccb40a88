"""Quality scores by nearest-neighbour voting on latent-semantic vectors.

Texts become weighted counts of hashed three-byte sequences, and of words that repeat
the word before them: logarithm of the count times the inverse document frequency over
the whole corpus. A truncated singular
value decomposition of a bounded labelled sample gives the latent directions. The
labelled vectors are broadcast, every document is compared with all of them in
blocks by exact cosine, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.texts import SpanHash, text_chunks, word_spans

HASHED = 2048
TERMS = HASHED + 1
REPEAT_WEIGHT = 4.0
PER_LABEL = 2000
DIRECTIONS = 64
NEIGHBOURS = 15


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed three-byte sequences and, last, of repeated words, one row a text."""
    n = len(offsets) - 1
    out = np.zeros((n, TERMS), np.float32)
    if len(data) < 3:
        return out
    wide = data.astype(np.uint32)
    code = (wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
    term = (code >> np.uint32(32 - HASHED.bit_length() + 1)).astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(offsets))
    inside = row[:-2] == row[2:]
    out[:, :HASHED] = np.bincount((row[:-2] * HASHED + term)[inside], minlength=n * HASHED).reshape(n, HASHED)
    starts, ends, first = word_spans(data, offsets)
    words = SpanHash(data)(starts, ends)
    same = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    same[first[:-1][first[:-1] < first[1:]]] = False
    out[:, HASHED] = np.diff(np.searchsorted(np.flatnonzero(same), first))
    return out


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit-length vectors of log counts times rarity; a text without terms stays zero."""
    out = np.log1p(counts) * rarity
    out[:, HASHED] *= REPEAT_WEIGHT
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def term_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of every term over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(TERMS, np.int64), 0
        for part, data, offsets in text_chunks(batches, text_col):
            found += (term_counts(data, offsets) > 0).sum(axis=0)
            rows += part.num_rows
        yield pa.record_batch([pa.array(np.arange(-1, TERMS)), pa.array(np.append(rows, found))], names=["term", "n"])

    sums = docs.select(text_col).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    n = np.zeros(TERMS + 1)
    for term, count in sums:
        n[term + 1] = count
    return np.log((1 + n[0]) / (1 + n[1:])).astype(np.float32) + 1


def latent_directions(vectors: np.ndarray, size: int = DIRECTIONS, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors as columns, by randomised subspace iteration."""
    size = min(size, *vectors.shape)
    basis = np.random.default_rng(7).standard_normal((vectors.shape[1], size)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(vectors.T @ (vectors @ basis))[0]
    return basis


def train_voters(docs: DataFrame, labels: DataFrame, rarity: np.ndarray,
                 per_label: int = PER_LABEL) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent directions, the labelled vectors and each one's signed vote weight.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). At most ``per_label`` documents of each
    label are used, chosen by a hash of the id; votes are weighted so that each label counts by
    its share of all labelled rows."""
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    shares = {int(r["label"]): r["count"] for r in known.groupBy("label").count().collect()}
    if not shares:
        return np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32)
    chosen = None
    for label in sorted(shares):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            rows = weighted(term_counts(data, offsets), rarity).astype(np.float16)
            yield pa.record_batch([part.column("doc_id"), part.column("label"), pa.array([r.tobytes() for r in rows])],
                                  names=["doc_id", "label", "vector"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("label").cast("int").alias("label"), "text")
              .mapInArrow(run, f"doc_id {id_type}, label int, vector binary").toPandas()
              .drop_duplicates("doc_id").sort_values("doc_id"))
    if sample.empty:
        return np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32)
    vectors = np.stack([np.frombuffer(v, np.float16) for v in sample["vector"]]).astype(np.float32)
    label = sample["label"].to_numpy()
    directions = latent_directions(vectors)
    latent = vectors @ directions
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    weight = np.array([shares[int(x)] / max((label == x).sum(), 1) for x in label])
    return directions, latent, (np.where(label == 1, 1, -1) * weight / weight.mean()).astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL,
                  neighbours: int = NEIGHBOURS, carry: bool = False, name: str = "score") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every document.

    With ``carry`` all columns of ``docs`` come along, so that filtering needs no join; ``name`` is
    then what to call the score where a column has that name already.

    Only the text enters a score. A text without terms (null, empty, under three bytes) and any
    text when no labels exist get the share of label 1 among the votes (0.5 without labels).
    Repeated rows stay repeated, an empty table gives an empty result, and further columns are
    not read. The broadcast holds at most ``2 * per_label`` vectors."""
    rarity = term_rarity(docs)
    directions, voters, votes = train_voters(docs, labels, rarity, per_label)
    plain = float(votes[votes > 0].sum() / np.abs(votes).sum()) if len(votes) else 0.5
    shared = docs.sparkSession.sparkContext.broadcast((rarity, directions, voters, votes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, directions, voters, votes = shared.value
        for part, data, offsets in text_chunks(batches, "text"):
            latent = weighted(term_counts(data, offsets), rarity) @ directions
            size = np.linalg.norm(latent, axis=1)
            score = np.full(part.num_rows, plain)
            if len(voters):
                near = (latent / np.maximum(size, 1e-9)[:, None]) @ voters.T
                k = min(neighbours, len(voters))
                top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                power = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 8 * np.abs(votes[top]) + 1e-12
                score = np.where(size > 1e-6, (power * (votes[top] > 0)).sum(axis=1) / power.sum(axis=1), plain)
            kept = [(column, part.column(column)) for column in (part.schema.names if carry else ["doc_id"])]
            yield pa.record_batch([*[values for _, values in kept], pa.array(score.astype(np.float64))],
                                  names=[*[column for column, _ in kept], name])

    docs = docs if carry else docs.select("doc_id", "text")
    fields = docs.schema.fields if carry else [docs.schema["doc_id"]]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(name, T.DoubleType())]))


def held_out(doc_id="doc_id"):
    """Whether a document belongs to the fifth of the ids that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
