"""Removal of repeated byte strings of a minimum length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.repeats import Windows, covered, repeated_spans
from pitwall.llm.tables import by_row
from pitwall.llm.texts import text_chunks


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes themselves."""
    return data, offsets


def without_repeated_strings(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    A byte is removed when a string of ``least_bytes`` bytes covers it that also starts earlier
    (smaller id, or same document and earlier start); strings are judged on the texts as given and
    never cross documents. ``n_spans`` counts the maximal removed runs. Cuts may fall inside a
    character, hence the binary result. Null texts count as empty. Rows with a repeated or null
    id are documents of their own, a null id being the largest. An empty table gives an empty result
    and further columns are not read. A step holds a whole text and about eighty times its length."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = Windows(byte_units, least_bytes, max(1, least_bytes // 3))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            gone = covered(part.column("spans"), offsets, least_bytes)
            begins = gone.copy()
            inner = offsets[1:-1][offsets[1:-1] < len(data)]
            begins[1:] &= ~gone[:-1]
            begins[inner] = gone[inner]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            count = lambda flags: pa.array(np.diff(np.searchsorted(np.flatnonzero(flags), offsets)))
            yield pa.record_batch([part.column(0), pa.array(np.diff(offsets)), count(gone), count(begins),
                                   pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return by_row(docs, lambda rows: rows.join(repeated_spans(rows, kind), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without repeated strings of 100 bytes."""
    found = without_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
