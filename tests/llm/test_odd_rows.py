"""Repeated and null ids, rows stored twice, and columns whose names the operators use themselves."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from pitwall.llm import exact, mixing, near, passages, substrings, tables, templates

RNG = random.Random(21)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


A, B, C, D, E = (prose(n) for n in (60, 80, 60, 90, 70))
NEAR_D = D.replace(" ", "  ", 3)
# One id with two texts, the same row twice, copies with null ids only and with other ids too.
ROWS = [(1, A), (1, B), (2, C), (2, C), (None, A), (None, D), (None, D), (3, NEAR_D), (None, None), (4, ""), (None, E)]
COLUMNS = ["score", "runs", "row_id", "given_id", "keep_id", "component_id", "start", "size", "spans", "forms"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{k % 2}", len(t or ""), *[k] * len(COLUMNS)) for k, (i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} int" for c in COLUMNS))


def test_ids_of_their_own_only_where_needed(spark, docs):
    unique = spark.createDataFrame([(5, "a"), (6, "b")], "doc_id long, text string")
    assert tables.by_row(unique, lambda rows: rows) is unique
    seen = []
    back = tables.by_row(docs, lambda rows: seen.append([r.doc_id for r in rows.collect()]) or rows)
    assert len(set(seen[0])) == len(ROWS) and back.columns == docs.columns
    assert sorted(back.collect(), key=repr) == sorted(docs.collect(), key=repr)


def test_exact_duplicates(docs):
    rows = exact.exact_duplicates(docs).collect()
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in (A, B, C, D, NEAR_D, E, "")}
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows) == Counter([
        (1, 1, 2, True, digest[A]), (None, 1, 2, False, digest[A]), (1, 1, 1, True, digest[B]), (2, 2, 2, True, digest[C]),
        (2, 2, 2, False, digest[C]), (None, None, 2, True, digest[D]), (None, None, 2, False, digest[D]),
        (3, 3, 1, True, digest[NEAR_D]), (None, 4, 2, False, digest[""]), (4, 4, 2, True, digest[""]), (None, None, 1, True, digest[E])])


def test_near_duplicates(docs):
    rows = near.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in rows) == Counter([
        (1, 1, True), (1, 1, True), (None, 1, False), (2, 2, True), (2, 2, False), (3, 3, True), (None, 3, False), (None, 3, False),
        (None, None, True), (4, 4, True), (None, None, True)])


def test_repeated_parts(docs):
    rows = passages.without_repeated_passages(docs).collect()
    assert len(rows) == len(ROWS) and sum(r.n_removed == r.n_words > 0 for r in rows) == 4
    assert all(r.n_removed in (0, r.n_words) for r in rows)
    rows = substrings.without_repeated_strings(docs).collect()
    assert len(rows) == len(ROWS) and sum(r.n_removed == r.n_bytes > 0 for r in rows) == 3
    assert len(templates.without_template_lines(docs, least_documents=2).collect()) == len(ROWS)


def test_mix_takes_each_row_at_most_twice(docs):
    taken = Counter()
    rows = mixing.mixed_documents(docs, block_words=8).collect()
    for row in rows:
        taken[row.doc_id, row.score] += len(row.text.split())
    assert all(n <= 2 * len((ROWS[k][1] or "").split()) and ROWS[k][0] == i for (i, k), n in taken.items())
    assert sum(taken.values()) == pytest.approx(1.5 * sum(len((t or "").split()) for _, t in ROWS), rel=0.05)


def test_every_stage_of_the_pipeline(spark, docs, tmp_path):
    """All stages one after another, on odd rows and on none; good texts stay and of copies one."""
    labels = [(i, int(i < 200), 0) for i in range(100, 300)]
    known = [(i, prose(60) if good else "!!! ### " * 40, "en", "s0", 9, *[0] * len(COLUMNS)) for i, good, _ in labels]
    table = docs.unionByName(spark.createDataFrame(known, docs.schema))
    for name, rows in (("full", table), ("none", table.limit(0))):
        folder = str(tmp_path / name)
        rows.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    stages, found = dict(corpus_pipeline.STAGES), table
    folder = str(tmp_path / "full")
    good = tables.stored(stages["keep_good"](spark, found, folder), "good")
    texts = Counter(r.text for r in good.collect())
    assert good.columns == table.columns and {A, B, C, D, E} <= set(texts) and not any("###" in (t or "") for t in texts)
    single = tables.stored(stages["drop_copies"](spark, good, folder), "single")
    assert Counter(r.text or "" for r in single.collect()) == Counter({t or "": 1 for t in texts})
    apart = tables.stored(stages["drop_near_copies"](spark, single, folder), "apart")
    left = [r.text for r in apart.collect()]
    assert apart.columns == table.columns and len(left) == len({t or "" for t in texts}) - 1 and (D in left) != (NEAR_D in left)
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "n_tokens", "ids", "decoded"} == set(out.columns) and out.count() >= len([t for t in left if t])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
