"""BPE encoding through a table of distinct words, and decoding through an id-to-piece table.

The vocabulary's normaliser and split pattern never join characters across white
space, so the ids of a text are the ids of its white-space separated words in
order. Each batch of documents is split into words, every distinct word is encoded
once, and the ids are joined back by word position with array lookups. Decoding
looks every id up in the table of pieces and joins them with spaces, as the
vocabulary defines no decoder of its own.

The table of distinct words belongs to one batch: joining all word positions of a
corpus with one global table would shuffle many times the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.texts import text_chunks, word_spans
from pitwall.llm.tokens import load_bytes

ENCODE_BYTES = 8 << 20
ENCODE_WORDS = 4096  # the library's results are large; few of them exist at a time


def _gather(values: np.ndarray, offsets: np.ndarray, take: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``take`` of a list array given by values and offsets, concatenated, with the new offsets."""
    sizes = (offsets[1:] - offsets[:-1])[take]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(ends[-1]) + np.repeat(offsets[take] - ends[:-1], sizes)
    return values[index], ends


class WordEncoder:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        pieces = [(self.tokenizer.id_to_token(i) or "").encode("utf-8") + b" " for i in range(size)]
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a text buffer, and the offset of each row's first id."""
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        letters, bounds = _words(data, starts, ends)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters))
        table = pc.dictionary_encode(words)
        lists = [np.array(e.ids, np.uint32) for first_word in range(0, len(table.dictionary), ENCODE_WORDS)
                 for e in self.tokenizer.encode_batch_fast(
                     table.dictionary.slice(first_word, ENCODE_WORDS).to_pylist(), add_special_tokens=False)]
        own = np.concatenate([[0], np.cumsum([len(ids) for ids in lists])])
        flat = np.concatenate(lists)
        ids, position = _gather(flat, own, table.indices.to_numpy())
        return ids, position[first]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of one row's ids."""
        return _gather(self.piece_bytes, self.piece_offsets, ids)[0][:-1].tobytes()


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes without what lies between them, and their offsets."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    return data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)], bounds


def encode_documents(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
                     digests_only: bool = False) -> DataFrame:
    """Per document: ``n_tokens``, ``ids`` (array of int) and ``decoded`` (text of the ids).

    With ``digests_only`` the ids and the text are replaced by ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256``. ``vocabulary`` is the content
    of a tokenizers JSON file. A null or empty text has no ids and decodes to an empty text.
    Repeated rows stay repeated and further columns are not read."""
    kind = docs.schema[id_col].dataType.simpleString()
    shape = "ids_sha256 string, decoded_sha256 string" if digests_only else "ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        coder = WordEncoder(vocabulary)
        for part, data, offsets in text_chunks(batches, text_col, ENCODE_BYTES if digests_only else ENCODE_BYTES // 4):
            ids, first = coder.encode(data, offsets)
            rows = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            if digests_only:
                out = [pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows]),
                       pa.array([hashlib.sha256(coder.decode(r)).hexdigest() for r in rows])]
            else:
                out = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32))),
                       pa.array([coder.decode(r).decode("utf-8") for r in rows], pa.string())]
            yield pa.record_batch([part.column(0), pa.array(np.diff(first)), *out],
                                  names=["doc_id", "n_tokens", *[f.split()[0] for f in shape.split(", ")]])

    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, n_tokens long, {shape}")


def word_vocabulary(path: str | None = None) -> bytes:
    """The word-level BPE vocabulary; the file defaults to the one in ``TOKENIZER_DIR``."""
    return load_bytes(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_vocabulary(), digests_only=True)
