"""Token counts of whole texts.

Texts are encoded in Arrow functions that return lengths only. Long texts are
cut at safe boundaries and the pieces of many texts are encoded in batches of
about equal bytes, so neither a very long text nor a run of them needs more
memory than any other batch.

A safe boundary is a single space between two other characters. The model
starts every text with a space of its own and no piece of its vocabulary holds
a space after another character, so the tokens left and right of such a space
are the same whether the text is cut there or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 256 << 10
PIECE_CHARS = 16 << 10
SAFE_SPACE = re.compile(r"(?<=[0-9A-Za-z.,]) (?=[0-9A-Za-z])")


def load_bytes(path: str) -> bytes:
    """A vocabulary file's content, read once by the caller and shipped with the function."""
    with open(path, "rb") as file:
        return file.read()


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe spaces into pieces of ``size`` characters or slightly more."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the content of a sentencepiece model file. Begin and end tokens are not
    counted. A null text counts as empty: zero bytes, zero tokens. Repeated rows stay
    repeated, an empty table gives an empty result, and further columns are not read."""
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            sizes = np.zeros(batch.num_rows, np.int64)
            pieces, rows, held = [], [], 0

            def flush():
                np.add.at(counts, rows, [len(ids) for ids in encoder.encode(pieces, num_threads=1)])

            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                sizes[row] = value.as_buffer().size if text else 0
                for piece in safe_pieces(text):
                    pieces.append(piece)
                    rows.append(row)
                    held += len(piece)
                    if held >= BATCH_BYTES:
                        flush()
                        pieces, rows, held = [], [], 0
            if pieces:
                flush()
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(counts), pa.array(counts > limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_col, text_col).mapInArrow(
        encode, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of every document; the model file defaults to the one in ``TOKENIZER_DIR``."""
    import os

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_bytes(path))
