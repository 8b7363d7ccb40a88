"""Line deduplication with a tree of line templates.

A token with a digit counts as a variable field, unless such tokens make up half of the line or more:
rows of numbers are compared as they are. What is left is the form of the line. Forms found in enough
documents are boilerplate.

Other forms are generalised among similar ones. Like a log parser of fixed depth, the tree sorts
them by their number of tokens and their leading tokens into leaves, and every leaf has a branch for each
further word at each of several positions, so it can hold many templates and a form lies in several
branches. The template of a branch keeps the words that most of its forms share. Forms that agree
with it in most of their words after the leading ones are its instances, and a template with
instances in enough documents is boilerplate too. All counts are sums over the whole corpus, so no
leaf is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import by_row, stored
from pitwall.llm.texts import SpanHash, mix, signed, text_chunks, word_spans

LEADING = 3
# A template shares most words, so it has none at all of these positions with a probability below 2 ** -BRANCHES.
BRANCHES = 8
DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
FIELD = np.uint64(1)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start and end byte of every line (between line feeds)."""
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    row = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return row, starts, ends


class Lines(NamedTuple):
    """Per line its row, start and end byte, first token, number of tokens, form and leaf (0: has none).

    ``value`` has the hash of every token, which is ``FIELD`` for variable fields."""

    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    count: np.ndarray
    form: np.ndarray
    leaf: np.ndarray
    value: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    row, begin, end = lines(data, offsets)
    starts, ends, _ = word_spans(data, offsets)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    numeric = digits[ends] > digits[starts]
    first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    count = last - first
    numbers = np.concatenate([[0], np.cumsum(numeric)])
    words = count - (numbers[last] - numbers[first])
    # Of two tokens such as 'Page 7' one word is enough.
    worded = 2 * words + (count <= LEADING) > count
    value = np.where(numeric & np.repeat(worded, count), FIELD, SpanHash(data)(starts, ends))
    leaf = np.zeros(len(row), np.uint64)
    deep = np.flatnonzero(worded & (count > LEADING))
    leaf[deep] = mix(count[deep].astype(np.uint64))
    for i in range(LEADING):
        leaf[deep] = mix(leaf[deep] + value[first[deep] + i])
    return Lines(row, begin, end, first, count, SpanHash(value)(first, last), leaf, value)


def in_row(row: np.ndarray, form: np.ndarray) -> np.ndarray:
    """One key for a form in a row."""
    return mix(form ^ mix(row.astype(np.uint64)))


def listed(found: Lines, forms: pa.ListArray) -> np.ndarray:
    """Whether the form of each line is in its row's list (a null list has none)."""
    sizes = np.nan_to_num(forms.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    wanted = forms.flatten().to_numpy().view(np.uint64)
    return np.isin(in_row(found.row, found.form), in_row(np.repeat(np.arange(len(forms)), sizes), wanted))


def line_forms(docs: DataFrame, least_tokens: int) -> DataFrame:
    """``doc_id``, ``form`` and ``leaf`` of the lines that are long enough, equal forms of a row once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            found = read_lines(data, offsets)
            own = np.flatnonzero(found.count >= max(least_tokens, 1))
            own = own[np.unique(in_row(found.row[own], found.form[own]), return_index=True)[1]]
            yield pa.record_batch([pa.array(part.column(0).to_numpy()[found.row[own]]), pa.array(signed(found.form[own])),
                                   pa.array(signed(found.leaf[own]))], names=["doc_id", "form", "leaf"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, form long, leaf long")


def form_words(docs: DataFrame) -> DataFrame:
    """The words after the leading tokens of the forms listed for each text (``forms``).

    ``words`` is their number in the form; those marked ``branch`` lie at evenly spread positions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            found = read_lines(data, offsets)
            own = np.flatnonzero(listed(found, part.column("forms")))
            own = own[np.unique(found.form[own], return_index=True)[1]]
            rest = found.count[own] - LEADING
            line = np.repeat(np.arange(len(own)), rest)
            at = np.arange(len(line)) - np.repeat(np.cumsum(rest) - rest, rest)
            token = found.value[found.first[own][line] + LEADING + at]
            branch = (at * BRANCHES) % rest[line] < BRANCHES
            word = token != FIELD
            words = np.bincount(line[word], minlength=len(own))
            line, at, token, branch = line[word], at[word], token[word], branch[word]
            yield pa.record_batch([pa.array(signed(found.leaf[own][line])), pa.array(signed(found.form[own][line])),
                                   pa.array(words[line].astype(np.int32)), pa.array(at.astype(np.int32)),
                                   pa.array(signed(token)), pa.array(branch)],
                                  names=["leaf", "form", "words", "at", "token", "branch"])

    return docs.select("doc_id", "text", "forms").mapInArrow(
        run, "leaf long, form long, words int, at int, token long, branch boolean")


def in_documents(found: DataFrame, key: str, least_documents: int) -> DataFrame:
    """The values of ``key`` that rows of at least ``least_documents`` different documents have."""
    often = found.groupBy(key).count().where(F.col("count") >= least_documents).select(key)
    return (found.join(often, key).select(key, "doc_id").distinct().groupBy(key).count()
            .where(F.col("count") >= least_documents).select(key))


def dropped_forms(docs: DataFrame, least_documents: int, least_tokens: int) -> DataFrame:
    """``doc_id`` and ``forms``, the forms of its lines that recur or belong to recurring templates."""
    found = stored(line_forms(docs, least_tokens), "line_forms")
    whole = stored(in_documents(found, "form", least_documents), "recurring_forms")
    open_forms = found.where("leaf != 0").join(whole, "form", "left_anti")
    busy = open_forms.groupBy("leaf").count().where(F.col("count") >= least_documents).select("leaf")
    similar = stored(open_forms.join(busy, "leaf").select("doc_id", "form"), "similar_forms")
    spelled_in = (similar.groupBy("form").agg(F.min("doc_id").alias("doc_id"))
                  .groupBy("doc_id").agg(F.collect_list("form").alias("forms")))
    # Texts are merged with such lists whatever their size, here and below, so that the work grows in step.
    words = stored(form_words(docs.join(spelled_in.hint("merge"), "doc_id")).dropDuplicates(["form", "at"]), "form_words")

    # A word fixed in a branch stands in over half of its forms, so words that too few forms of the leaf
    # share are left out, and so are branches that lie in too few documents or hold the forms of another.
    shared = words.groupBy("leaf", "at", "token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    words = stored(words.join(shared, ["leaf", "at", "token"]), "shared_words")
    branches = words.where("branch").select("form", F.xxhash64("leaf", "at", "token").alias("branch"), F.col("n").alias("size"))
    content = [F.bit_xor(F.xxhash64("form", F.lit(i))).alias(f"content{i}") for i in range(2)]
    different = (branches.join(similar.groupBy("form").agg(F.count(F.lit(1)).alias("documents")), "form")
                 .groupBy("branch", "size").agg(F.sum("documents").alias("documents"), *content)
                 .where(F.col("documents") >= least_documents)
                 .groupBy("size", "content0", "content1").agg(F.min("branch").alias("branch")).select("branch"))
    spread = stored(words.drop("branch", "leaf").join(branches.join(different, "branch"), "form").where("2 * n > size")
                    .drop("n").withColumnRenamed("size", "n"), "branch_words")
    fixed = (spread.groupBy("branch", "at", "token").agg(F.count(F.lit(1)).alias("k"), F.first("n").alias("n"))
             .where("2 * k > n").select("branch", "at", "token"))
    members = (spread.join(fixed, ["branch", "at", "token"]).groupBy("branch", "form")
               .agg(F.count(F.lit(1)).alias("same"), F.first("words").alias("words")).where("2 * same > words")
               .select("branch", "form"))
    members = stored(members, "template_forms")
    recurring = in_documents(members.join(similar, "form"), "branch", least_documents)
    gone = whole.unionByName(members.join(recurring, "branch").select("form").distinct())
    return found.join(gone, "form").groupBy("doc_id").agg(F.collect_set("form").alias("forms"))


def without_template_lines(docs: DataFrame, least_documents: int = 5, least_tokens: int = 1) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines of templates found in at least ``least_documents`` documents are dropped; lines of fewer
    than ``least_tokens`` tokens and blank lines always stay. Null and empty texts have no lines. Rows
    with a repeated or null id are documents of their own. An empty table gives an empty result and further
    columns are not read. A step holds a whole text and about forty times its length."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            found = read_lines(data, offsets)
            gone = listed(found, part.column("forms"))
            stays = np.repeat(~gone, found.end - found.begin)
            ends = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
            kept = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(ends), pa.py_buffer(data[stays]))
            yield pa.record_batch([part.column(0), pa.array(np.bincount(found.row, minlength=part.num_rows)),
                                   pa.array(np.bincount(found.row[gone], minlength=part.num_rows)), kept],
                                  names=["doc_id", "n_lines", "n_dropped", "kept_text"])

    return by_row(docs, lambda rows: rows.join(
        dropped_forms(rows, least_documents, least_tokens).hint("merge"), "doc_id", "left").mapInArrow(
            cut, "doc_id long, n_lines long, n_dropped long, kept_text string"))


def document_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines of templates that recur across documents."""
    return without_template_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
