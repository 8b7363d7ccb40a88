"""Removal of repeated passages by relative Lempel-Ziv parsing.

The corpus itself is the reference: its blocks (see ``repeats``) are indexed by anchor and content.
Every document is factored into blocks that occur earlier, which join to long factors, and blocks
that do not. Where a factor ends inside a block, the windows at that boundary are looked up one by
one, so a passage is found whatever its position. Factors of at least one window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.repeats import Windows, covered, repeated_spans
from pitwall.llm.tables import by_row
from pitwall.llm.texts import SpanHash, text_chunks, word_spans


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word."""
    starts, ends, first = word_spans(data, offsets)
    return SpanHash(data)(starts, ends), first


def without_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed when a window of ``window_words`` words covers it whose word sequence also
    starts earlier (smaller id, or same document and earlier start); windows are judged on the
    texts as given. The kept words are joined by single spaces. Null and empty texts have no words.
    Rows with a repeated or null id are documents of their own, a null id being the largest. An
    empty table gives an empty result and further columns are not read. A step holds a whole text and
    about forty times its length."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = Windows(word_units, window_words, max(1, window_words // 3))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            starts, ends, first = word_spans(data, offsets)
            gone = covered(part.column("spans"), first, window_words)
            begin, size = starts[~gone], (ends - starts)[~gone] + 1
            bounds = np.concatenate([[0], np.cumsum(size)])
            words = np.append(data, np.uint8(32))[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)]
            words[bounds[1:] - 1] = 32  # one space after every kept word; the last one of a text is cut off
            own = bounds[np.searchsorted(begin, offsets)]
            texts = [words[x:max(x, y - 1)].tobytes().decode("utf-8") for x, y in zip(own[:-1], own[1:], strict=True)]
            yield pa.record_batch([part.column(0), pa.array(np.diff(first)),
                                   pa.array(np.diff(np.searchsorted(np.flatnonzero(gone), first))), pa.array(texts, pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept_text"])

    return by_row(docs, lambda rows: rows.join(repeated_spans(rows, kind), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without repeated passages of 20 words."""
    found = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
