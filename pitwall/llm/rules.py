"""Quality rules as weak supervision.

Every rule looks at one statistic of a text and votes good, votes bad or abstains.
Expectation-maximisation over the votes of all documents estimates how often each
rule is right about good and about bad texts, and the posterior probability of
"good" decides instead of a demand that every rule passes. Documents with the same
votes share a posterior, so the estimation runs on one counted row per vote pattern,
at most 3 ** (number of rules) whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.texts import SpanHash, mix, text_chunks, word_spans

SYMBOLS = b"#*$%&|<>"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
         "n_marks", "n_symbol_words")


class Rule(NamedTuple):
    """Votes good up to ``good``, bad from ``bad`` on, and abstains between; ``value`` is SQL over the statistics."""

    name: str
    value: str
    good: float
    bad: float


RULES = (
    Rule("symbols_per_word", "n_symbols / n_words", 0.02, 0.1),
    Rule("symbol_share_of_text", "n_symbols / greatest(word_chars, 1)", 0.01, 0.03),
    Rule("words_with_symbols", "n_symbol_words / n_words", 0.05, 0.15),
    Rule("upper_case_share", "n_upper / greatest(n_letters, 1)", 0.2, 0.5),
    Rule("repeated_words", "n_repeat_words / n_words", 0.2, 0.45),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.2, 0.6),
    Rule("exclamations_per_word", "n_marks / n_words", 0.05, 0.3),
    Rule("word_length", "abs(word_chars / n_words - 6)", 3.0, 5.0),
)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _per_row(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each row."""
    return np.diff(np.searchsorted(positions, offsets))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """``STATS`` of every row of a text buffer, each an array of counts."""
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    if not len(starts):
        return {name: np.zeros(len(n_words), np.int64) for name in STATS}
    kinds = np.zeros(256, np.uint8)
    kinds[list(SYMBOLS)] = 1
    kinds[ord("A"):ord("Z") + 1] = 2
    kinds[ord("a"):ord("z") + 1] = 3
    kinds[ord("!")] = 4
    found = kinds[data]
    upper = _per_row(np.flatnonzero(found == 2), offsets)
    marked = np.unique(np.searchsorted(starts, np.flatnonzero(found == 1), side="right") - 1)
    span = SpanHash(data)

    # Lines that hold a word, keyed by row and content.
    breaks = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1, [len(data)]]))
    begin, end = breaks[:-1], breaks[1:].copy()
    end[data[end - 1] == 10] -= 1
    full = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[full], end[full]
    row = np.searchsorted(offsets, begin, side="right") - 1
    keys = np.unique(mix(span(begin, end) ^ mix(row.astype(np.uint64))), return_index=True)[1]
    n_lines = np.bincount(row, minlength=len(n_words))

    # Three-word windows found twice or more in their row cover their words.
    words = SpanHash(span(starts, ends))
    at = np.arange(max(len(starts) - 2, 0))
    row_of = np.repeat(np.arange(len(n_words)), n_words)
    at = at[row_of[at] == row_of[at + 2]]
    again = at[_repeats(mix(words(at, at + 3) ^ mix(row_of[at].astype(np.uint64))))]
    covered = np.zeros(len(starts), bool)
    for shift in range(3):
        covered[again + shift] = True
    inside = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=inside[1:])
    letters_before = np.concatenate([[0], np.cumsum(inside[ends] - inside[starts])])
    return {
        "n_words": n_words, "word_chars": np.diff(letters_before[first]),
        "n_symbols": _per_row(np.flatnonzero(found == 1), offsets),
        "n_dup_lines": n_lines - np.bincount(row[keys], minlength=len(n_words)),
        "n_repeat_words": _per_row(np.flatnonzero(covered), first), "n_lines": n_lines, "n_upper": upper,
        "n_letters": upper + _per_row(np.flatnonzero(found == 3), offsets),
        "n_marks": _per_row(np.flatnonzero(found == 4), offsets), "n_symbol_words": _per_row(marked, first),
    }


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of each document's whole text; a null text has none (all zero)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, text_col):
            found = text_statistics(data, offsets)
            yield pa.record_batch([part.column(0), *[pa.array(found[s].astype(np.int64)) for s in STATS]],
                                  names=["doc_id", *STATS])

    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{s} long" for s in STATS))


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 to abstain; a text without words gets no votes."""
    value = F.expr(rule.value)
    return F.when(F.col("n_words") == 0, 0).when(value <= rule.good, 1).when(value >= rule.bad, -1).otherwise(0)


GOOD_TEXT = (0.97, 0.025, 0.005)
BAD_TEXT = (0.6, 0.1, 0.3)


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50, prior: float = 0.8,
               belief: float = 0.1) -> np.ndarray:
    """Posterior probability of "good" for each vote pattern.

    ``votes`` holds one pattern a row (1, 0, -1 per rule), ``counts`` how many documents have it.
    The estimation starts from ``GOOD_TEXT`` and ``BAD_TEXT``, the chances that a rule votes good,
    abstains or votes bad: a rule seldom faults a good text, and a bad text usually fails one or two
    rules only. These beliefs keep the weight of a share ``belief`` of the documents, so that the
    two classes cannot drift to any other grouping that happens to be frequent."""
    if not len(votes):
        return np.zeros(0)
    seen = np.stack([votes == 1, votes == 0, votes == -1], axis=2).astype(float)
    start = [np.tile(chances, (votes.shape[1], 1)) for chances in (GOOD_TEXT, BAD_TEXT)]
    good, bad = (table.copy() for table in start)
    held = belief * counts.sum()
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + (seen * np.log(good / bad)).sum(axis=(1, 2))
        now = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        prior = float((counts @ now + 1) / (counts.sum() + 2))
        for table, first, weight in ((good, start[0], counts * now), (bad, start[1], counts * (1 - now))):
            table[:] = (np.einsum("p,prv->rv", weight, seen) + held * first) / (weight.sum() + held)
    return now


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep_from: float = 0.5) -> DataFrame:
    """Per document its statistics, ``probability`` of being good, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their words in
    repeated three-word windows; they are never kept. Others are kept when the posterior is at
    least ``keep_from``. Null and empty texts count as texts without words. Repeated rows stay
    repeated; an empty table gives an empty result; columns besides ``doc_id`` and ``text`` are
    not read."""
    spark = docs.sparkSession
    names = [f"vote_{rule.name}" for rule in rules]
    stats = stored(with_statistics(docs), "text_statistics").withColumns(
        {name: vote(rule) for name, rule in zip(names, rules, strict=True)})
    patterns = stats.groupBy(names).count().toPandas()  # at most 3 ** len(rules) rows
    patterns["probability"] = posteriors(patterns[names].to_numpy(), patterns["count"].to_numpy(dtype=float))
    found = spark.createDataFrame([tuple(r) for r in patterns[[*names, "probability"]].itertuples(index=False)],
                                  ", ".join(f"{n} int" for n in names) + ", probability double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (stats.join(F.broadcast(found), names)
            .select("doc_id", *STATS, "probability", failed.alias("base_failed"),
                    (~failed & (F.col("probability") >= keep_from)).alias("kept")))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics and the verdict for every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
