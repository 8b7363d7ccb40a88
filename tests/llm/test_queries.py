"""Queries over stored tables: held-out labels, digests, text statistics by brute force, and later arrivals."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest

from pitwall.llm import encode, exact, neighbours, rules

RNG = random.Random(12)
WORDS = ["".join(RNG.choices("abcdefghé", k=RNG.randint(2, 7))) for _ in range(200)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


# Made-up texts: good ones, noisy ones, repeated lines and words, blanks.
LINE = prose(6)
TEXTS = {i: prose(60) if i % 3 else "!! ### " * 20 + prose(20).upper() for i in range(120)} | {
    200: None, 201: "", 202: " \n\t\n ", 203: f"{LINE}\n{LINE}\r\n{LINE}\n\n {LINE}", 204: "a b c a b c\x0bd|e a b", 205: "x " * 70,
    206: f"\n{prose(55)}\n#\n#\n<é>"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def write_labels(spark, folder: str, held_out_quality) -> str:
    """A copy of the folder's documents with labels; ``held_out_quality`` gives those of the held-out fifth."""
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{folder}/{held_out_quality.__name__}/documents.parquet")
    rows = [(i, held_out_quality(i) if zlib.crc32(str(i).encode()) % 5 == 0 else int(i % 3 > 0)) for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{folder}/{held_out_quality.__name__}/labels.parquet")
    return f"{folder}/{held_out_quality.__name__}"


def test_scores_do_not_depend_on_held_out_labels(spark, folder):
    def right(i):
        return int(i % 3 > 0)

    def wrong(i):
        return int(i % 3 == 0)

    found = [{r.doc_id: r for r in neighbours.document_quality_scores(spark, write_labels(spark, folder, f)).collect()}
             for f in (right, wrong)]
    assert set(found[0]) == set(TEXTS)
    for i, row in found[0].items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and row.predicted == int(row.score >= 0.3)
        assert row.score == pytest.approx(found[1][i].score, abs=1e-4)
        assert i >= 120 or row.predicted == int(i % 3 > 0)


def test_encoding_digests(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in encode.document_encoding_digests(spark, folder).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_text_statistics(spark, folder):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    rows = rules.document_quality_rules(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        times = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and not (row.kept and row.base_failed)


def test_later_arrivals_meet_the_groups_before_them(spark, tmp_path):
    """The state keeps every digest: a second folder of files changes old groups and adds new ones."""
    arrivals, state = str(tmp_path / "arrivals"), str(tmp_path / "state")
    found = []
    for rows in ([(1, "a"), (5, "a"), (2, "b")], [(3, "a"), (9, "b"), (4, "c")], []):
        prints = exact.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
        prints.write.mode("append").parquet(arrivals)
        groups = exact.update_groups(spark, arrivals, state, prints.schema).collect()
        found.append({r.digest: (r.keep_id, r.group_size) for r in groups})
    a, b, c = (hashlib.sha256(t.encode()).hexdigest() for t in "abc")
    assert found[0] == {a: (5, 2), b: (2, 1)} and found[1] == found[2] == {a: (5, 3), b: (9, 2), c: (4, 1)}
