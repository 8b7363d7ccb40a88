"""The filter audit against running every order of the filters one after another."""

from __future__ import annotations

import itertools
import re

from pitwall.llm import interactions


def fails(name: str, doc_id, text: str, texts: list) -> bool:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": lambda: len(words) < 200, "B": lambda: 100 * len(set(words)) < 50 * len(words),
            "C": lambda: 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": lambda: bool(re.search(r"[#$%&*|]", text)),
            "E": lambda: doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in texts)}[name]()


def audit(rows: list, good: set, toxic: set) -> dict:
    texts = [(i, t or "") for i, t, _ in rows]
    failed = {k: {f for f in "ABCDE" if fails(f, i, t, texts)} for k, (i, t) in enumerate(texts)}
    out = {}
    for part in {s or "" for _, _, s in rows}:
        own = [k for k, row in enumerate(rows) if (row[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed[k] for k in own) - len(gone),
                    sum(failed[k] == {name} for k in own), sum(rows[k][0] in good for k in gone),
                    sum(rows[k][0] in toxic for k in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def sample() -> list:
    """Made-up texts that fail every filter alone and in company, with copies, a null id and repeated rows."""
    long, repeated = " ".join(f"w{i}" for i in range(230)), "same words " * 150
    texts = [long, long, long + " #", long.upper(), repeated, repeated, repeated + "$", "short", "short", "SHORT *", None, "",
             long + " X", "é" * 50, "a\x0bb\tc", long.upper() + "%", long.upper() + "%"]
    rows = [(i, t, [None, "", "web", "news"][i % 4]) for i, t in enumerate(texts * 2)]
    return [*rows, rows[1], rows[1], (None, long, "web"), (None, None, None), (3, "another text of this id", "web")]


def test_all_orders(spark, monkeypatch):
    rows = sample()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, part int, hash int")
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(20)] + [(None, 1, 1), (4, 0, None), (1, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = set(range(1, 20, 2)), set(range(0, 20, 3))
    expected = audit(rows, good, toxic)
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in interactions.filter_interactions(docs, labels).collect()}
    assert got == expected and len(got) == 600 * 3
    assert interactions.filter_interactions(docs.limit(0), labels).count() == 0
    assert interactions.filter_interactions(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_copies_of_a_very_common_text(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'own ' || id, 'common') as text").selectExpr(
        "*", "xxhash64(text) as hash")
    assert {r.doc_id for r in interactions.later_copies(docs).collect()} == {i for i in range(2, 3000) if i % 3}


def test_texts_that_share_a_hash_only(spark):
    docs = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (3, "b", 7), (4, "a", 7), (5, "c", 7)],
                                 "doc_id long, text string, hash long")
    assert sorted(r.doc_id for r in interactions.later_copies(docs).collect()) == [3, 4]
