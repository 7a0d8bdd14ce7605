import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from eventide.llm import filter_audit
from eventide.llm.filter_audit import interactions, text_failures
from eventide.llm.postings import difference, gallop, union

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_merges_equal_sets():
    rng = random.Random(1)
    for size in (0, 1, 5, 60, 400):
        lists = [sorted(rng.sample(range(500), rng.randint(0, size))) for _ in range(4)]
        assert union(lists) == sorted(set().union(*lists))
        assert difference(lists[0], lists[1]) == sorted(set(lists[0]) - set(lists[1]))
        assert all(gallop(lists[2], v, 0) == sum(x < v for x in lists[2]) for v in range(0, 501, 7))


def brute_force(rows):
    """Applies the filters to the documents one after the other."""
    def fails(doc_id, text):
        words = WORD.findall(text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(other < doc_id and (t or "") == text for other, t, *_ in rows)}

    found = {}
    failing = {r[0]: fails(r[0], r[1] or "") for r in rows}
    for part in {r[2] or "" for r in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if failing[r[0]][letter]]
                left = [r for r in left if not failing[r[0]][letter]]
                total[letter] += len(gone)
                everyone = [failing[r[0]] for r in own]
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[letter] for f in everyone) - len(gone),
                    sum(f[letter] and sum(f.values()) == 1 for f in everyone), sum(r[3] is True for r in gone), sum(r[4] is True for r in gone)]
        for (where, order, step), counts in found.items():
            if where == part:
                counts.append(total[order[step - 1]])
    return found


@pytest.mark.parametrize("at_once", [7, 100_000])
def test_every_order_equals_filtering_step_by_step(spark, monkeypatch, at_once):
    monkeypatch.setattr(filter_audit, "RANGE", at_once)
    rng, words = random.Random(4), [f"w{i}" for i in range(900)] + ["ABC", "a|b", "X"]
    texts = [None, "", "x", "A|B"] + [" ".join(rng.choices(words[-rng.choice([10, 200, 903]):], k=rng.choice([3, 150, 250]))) for _ in range(60)]
    texts += rng.choices(texts, k=40)
    rows = [(7 * i, t, rng.choice([None, "", "en", "de"]), rng.choice([True, False, None]), rng.random() < 0.3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean, toxic boolean")
    failures = text_failures(docs).join(docs.select("doc_id", "good", "toxic"), "doc_id")
    found = interactions(failures, "ABCDE", ["good", "toxic"]).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == brute_force(rows) and len(found) == 3 * 600


def test_odd_tables(corpus, nothing):
    twice = text_failures(corpus.union(corpus))
    assert twice.count() == 24 and {r["doc_id"] for r in twice.where("E").collect()} == {1, 4}
    once, both = (interactions(t, "ABCDE", []).orderBy("part", "filter_order", "step").collect() for t in (text_failures(corpus), twice))
    assert once == both
    assert interactions(text_failures(nothing), "ABCDE", []).count() == 0
    nameless = corpus.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    assert text_failures(nameless).count() == 8
