"""Corpus operators against brute force, the tokenizer libraries and held-out labels, on small odd inputs."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from pitwall.llm import components, encode, exact, mixing, near, neighbours, passages, rules, substrings, templates, tokens

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHAPE = "doc_id long, text string, lang string, source string, n_chars long, size long, start int, score double"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefgé") for _ in range(RNG.randint(1, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def sample() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, blanks, nulls, one word, a very long text."""
    base, shared = prose(200), prose(45)
    near_copies = [" ".join(w if i % 97 != k else "changed" for i, w in enumerate(base.split(" "))) for k in range(5)]
    texts = [None, "", " \n\t ", "one", "One", base, base, *near_copies, prose(4000), "x y " * 300, "same line\n" * 40,
             *[f"{prose(30)}\n{shared}  {prose(9)}" for _ in range(6)], "<|endoftext|> A\x0bB it's 42!", "É" * 130, "É" * 130]
    return dict(enumerate(texts))


TEXTS = sample()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 5 else None, 1, 9, 9, 0.5) for i, t in TEXTS.items()], SHAPE)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SHAPE)


def raw(i: int) -> bytes:
    return (TEXTS[i] or "").encode()


def covered(sequences: list, length: int) -> list[bytearray]:
    """Units covered by a window that starts earlier as well, by looking every window up."""
    seen, out = set(), []
    for units in sequences:
        flags = bytearray(len(units))
        for at in range(len(units) - length + 1):
            window = units[at:at + length]
            if window in seen:
                flags[at:at + length] = b"\1" * length
            seen.add(window)
        out.append(flags)
    return out


def test_repeated_passages(docs, none):
    words = [tuple(WORD.findall(raw(i))) for i in TEXTS]
    for row in passages.without_repeated_passages(docs).collect():
        gone = covered(words, 20)[row.doc_id]
        kept = b" ".join(w for w, g in zip(words[row.doc_id], gone, strict=True) if not g)
        assert (row.n_words, row.n_removed, row.kept_text.encode()) == (len(gone), sum(gone), kept)
    assert passages.without_repeated_passages(none).count() == 0


def test_repeated_strings(docs, none):
    flags = covered([raw(i) for i in TEXTS], 100)
    for row in substrings.without_repeated_strings(docs).collect():
        gone = flags[row.doc_id]
        kept = bytes(b for b, g in zip(raw(row.doc_id), gone, strict=True) if not g)
        assert (row.n_removed, row.n_spans, bytes(row.kept)) == (sum(gone), len(re.findall(b"\1+", gone)), kept)
    assert substrings.without_repeated_strings(none).count() == 0


def test_exact_duplicates_with_full_and_colliding_digests(docs, none):
    groups = {}
    for i in TEXTS:
        groups.setdefault(raw(i), []).append(i)
    for bits in (256, 4):
        rows = exact.exact_duplicates(docs, digest_bits=bits).collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            group = groups[raw(row.doc_id)]
            assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
            assert row.text_sha256 == hashlib.sha256(raw(row.doc_id)).hexdigest()
    assert exact.exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    sets = {}
    for i in TEXTS:
        words = WORD.findall(raw(i).lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    head = {i: i for i in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    head[a] = head[b] = min(head[a], head[b])
    rows = near.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), head[i], head[i] == i) for i in TEXTS}
    assert near.near_duplicates(none).count() == 0


def test_parities_differ_in_no_more_cells_than_the_sets():
    found = np.random.default_rng(3).integers(0, 1 << 63, 3000).astype(np.uint64)
    first = np.array([0, 0, 900, 3000])
    sets = [set(found[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
    maps = near.parities(found, first)
    for i in range(3):
        for k in range(3):
            cells = sum(bin(int(x) & (1 << 64) - 1).count("1") for x in maps[i] ^ maps[k])
            assert cells <= len(sets[i] ^ sets[k]) and (i != k or cells == 0)
    one_changed = near.parities(np.append(found[:899], np.uint64(7)), np.array([0, 900]))
    assert sum(bin(int(x) & (1 << 64) - 1).count("1") for x in one_changed[0] ^ maps[1]) in (0, 2)


def test_token_counts_equal_the_library(docs, none):
    import sentencepiece

    model = tokens.load_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in tokens.count_tokens(docs, model).collect():
        assert (row.n_bytes, row.n_tokens) == (len(raw(row.doc_id)), len(library.encode(TEXTS[row.doc_id] or "")))
    long = prose(9000)
    assert sum(len(library.encode(p)) for p in tokens.safe_pieces(long, 100)) == len(library.encode(long))
    assert tokens.count_tokens(none, model).count() == 0


def test_encoding_equals_the_library(docs, none):
    from tokenizers import Tokenizer

    vocabulary = encode.word_vocabulary()
    library = Tokenizer.from_str(vocabulary.decode())
    for row in encode.encode_documents(docs, vocabulary).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode.encode_documents(none, vocabulary).count() == 0


def test_mix_meets_targets(docs, none):
    rows = mixing.mixed_amounts(docs, block_words=8).collect()
    assert sorted(r.doc_id for r in rows) == list(TEXTS)
    by_target = {}
    for row in rows:
        assert row.size == len(WORD.findall(raw(row.doc_id))) and row.taken <= 2 * row.size
        by_target[(row.source_size, row.target)] = by_target.get((row.source_size, row.target), 0) + row.taken
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(taken == pytest.approx(target, rel=0.05, abs=16) for (_, target), taken in by_target.items())
    assert rows == mixing.mixed_amounts(docs, block_words=8).collect() or sorted(rows) == sorted(
        mixing.mixed_amounts(docs, block_words=8).collect())
    texts = mixing.mixed_documents(docs, block_words=8)
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text.encode())) for r in texts.collect()) == sum(by_target.values())
    assert mixing.mixed_amounts(none).count() == 0


def test_permutations_and_shares():
    for n in (1, 2, 17, 64, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 3)) == list(range(n))
    assert mixing.reshared_targets([100, 10, 10], [3, 1, 2], 180, 2) == [140.0, 20.0, 20.0]


def test_rules_find_symbol_noise(spark, none):
    good = [(i, prose(80), "x") for i in range(60)]
    noisy = [(100 + i, " ".join(w + "***" for w in prose(80).split()), "x") for i in range(12)]  # made-up noise
    rows = rules.judge_quality(spark.createDataFrame([*good, *noisy, (500, None, None), (501, "a b c " * 40, "x")],
                                                     "doc_id long, text string, n_words string")).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60))
    found = {r.doc_id: r for r in rows}
    assert found[501].n_repeat_words == 120 and found[501].base_failed and found[100].n_symbols == 240
    assert found[500].n_words == 0 and rules.judge_quality(none).count() == 0


def test_neighbours_score_held_out_texts(spark, none):
    rows = [(i, prose(60) if i % 3 else prose(60).upper() + " !!", i % 3 and 1) for i in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 2], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in neighbours.score_quality(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows if not i % 2)
    assert 0 <= scores[900] == scores[901] <= 1
    assert neighbours.score_quality(docs, labels.limit(0)).where("score = 0.5").count() == len(scores)
    assert neighbours.score_quality(none, labels).count() == 0


def test_template_lines_are_dropped(spark, none):
    own = [prose(12) for _ in range(8)]
    rows = [(i, f"{text}\nPrinted on page {i} of this report by {VOCABULARY[i]}\n{text[::-1]}") for i, text in enumerate(own)]
    docs = spark.createDataFrame([*rows, (50, None), (51, "")], "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in templates.without_template_lines(docs).collect()}
    assert got == {i: (3, 1, f"{text}\n{text[::-1]}") for i, text in enumerate(own)} | {50: (0, 0, ""), 51: (0, 0, "")}
    assert templates.without_template_lines(none).count() == 0


def test_template_lines_among_other_lines_with_the_same_opening(spark):
    """Made-up lines: two repeated ones and a template share their leaf with more lines that are all different."""
    def opening(i: int) -> str:
        return "It was a " + " ".join(f"{w}{'abcdefghijklmnopqrst'[i]}" for w in ("k", "l", "m", "n", "o", "p"))

    repeated = ["It was a gift from all readers of ours", "It was a pleasure to see you here today"]
    texts = [[opening(i), f"It was a {VOCABULARY[i]}xx", f"{i} {i + 70} {i * 3}.5 {i}1", f"Year {i} {i}2 {i}3 {i}4"] for i in range(20)]
    for i in range(6):
        texts[i] += [repeated[0], "Read more", "Next"]
        texts[i + 6] += [repeated[1], f"Page {i}"]
        texts[i + 12] += [f"It was a letter sent by {VOCABULARY[i]}yy to us"]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = templates.without_template_lines(docs).collect()
    assert {r.doc_id: r.kept_text.rstrip("\n") for r in rows} == {i: "\n".join(t[:4]) for i, t in enumerate(texts)}


def test_components_in_one_task_and_in_steps(spark):
    """A path, a ring, a star, a repeated link and a link of a node with itself, by both ways."""
    links = [(i, i + 1) for i in range(10, 40)] + [(50 + i, 50 + (i + 1) % 7) for i in range(7)]
    links += [(90, 60 + i) for i in range(9)] + [(90, 60), (99, 99)]
    expected = ({i: 10 for i in range(10, 41)} | {i: 50 for i in range(50, 57)}
                | {i: 60 for i in [*range(60, 69), 90]})
    table = spark.createDataFrame(links, "a long, b long").repartition(3)
    for small_graph in (1000, 0):
        rows = components.connected_components(table, small_graph).collect()
        assert len(rows) == len(expected) and {r.id: r.component for r in rows} == expected
    assert components.connected_components(table.limit(0)).count() == 0


def test_components_of_nodes_with_two_smaller_neighbours(spark):
    """No node is both a larger and a smaller end here, yet the links are no stars."""
    table = spark.createDataFrame([(4, 1), (4, 3), (5, 3), (5, 2)], "a long, b long")
    for small_graph in (1000, 0):
        rows = components.connected_components(table, small_graph).collect()
        assert sorted((r.id, r.component) for r in rows) == [(i, 1) for i in range(1, 6)]
