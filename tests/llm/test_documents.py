import re

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.fingerprints import similarity, with_fingerprints
from eventide.llm.line_quality import cleaned, judged
from eventide.llm.mixing import leaf_budgets, mixed, shares
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import candidates, redacted, spans_text, with_spans
from eventide.llm.toxicity import fit, posterior_labels, scored


def test_near_duplicates_against_all_pairs(spark, corpus, nothing):
    words = np.random.default_rng(5).integers(0, 400, 60).astype(str)
    rows = [(100 + i, " ".join(np.where(np.arange(60) < 2 * i, "new" + str(i), words))) for i in range(12)]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    names = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    names[a] = names[b] = min(names[a], names[b])
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == names
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(v) for k, v in sets.items()}
    assert near_duplicates(nothing).count() == 0


def test_lines_of_many_documents_go_and_their_documents_stay(spark, corpus, nothing):
    # Made-up documents: 30 share a footer; 12 are copies of one text.
    own = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + k)}{'x' * (i // 26)}" for k in range(25))
    rows = [(i, f"{own(i)}\nAll rights reserved by nobody", "h") for i in range(30)]
    rows += [(100 + i, f"{own(77)}\n{own(78)}", "h") for i in range(12)]
    rows += [(200, "All rights reserved by nobody\n" * 9, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r["doc_id"]: r["text"] for r in cleaned(docs).collect()}
    assert left == {i: t.removesuffix("\nAll rights reserved by nobody") for i, t, _ in rows if i < 200}
    assert {r["doc_id"] for r in judged(docs).where("kept").collect()} == set(left)
    odd = {r["doc_id"]: r for r in judged(corpus).collect()}
    assert len(odd) == 12 and odd[0]["kept"] and not odd[3]["kept"] and odd[7]["n_repeat_words"] == 3000
    assert judged(nothing).count() == 0 and cleaned(nothing).count() == 0


def test_template_lines_go_whatever_they_stand_with(spark):
    # Made-up pages: 20 lines are on each of them, and one is its own.
    template = [f"Menu entry {chr(97 + k)} of the site" for k in range(20)]
    own = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25)) for i in range(60)]
    docs = spark.createDataFrame([(i, "\n".join([*template, x]), f"h{i % 3}") for i, x in enumerate(own)],
                                 "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in cleaned(docs).collect()} == dict(enumerate(own))


def test_copies_do_not_raise_the_limit_for_others(spark):
    # Made-up documents: 12 of 60 share a footer, beside 1,000 copies of another text.
    own = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25)) for i in range(61)]
    rows = [(i, own[i] + "\nPrinted on both sides" * (i < 12), "h") for i in range(60)]
    rows += [(100 + i, own[60], "h") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r["doc_id"]: r["text"] for r in cleaned(docs).collect()}
    assert left == {i: own[min(i, 60)] for i, _, _ in rows}


def test_remnants_of_few_words_are_rejected(spark):
    # Made-up documents: a footer of 20 words is on all; every second one has 3 other words, the rest 25.
    own = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25 if i % 2 else 3))
           for i in range(40)]
    footer = " ".join(f"f{chr(97 + k)}" for k in range(20))
    docs = spark.createDataFrame([(i, f"{x}\n{footer}", "h") for i, x in enumerate(own)],
                                 "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in cleaned(docs).collect()} == {i: own[i] for i in range(1, 40, 2)}
    assert {r["doc_id"] for r in judged(docs).where("kept").collect()} == set(range(1, 40, 2))


def test_personal_data_found_and_replaced(spark, corpus, nothing):
    # The numbers, addresses and credentials are made up for the test.
    texts = ["call +1 (269) 555-3296 4524132264652876 now", "password=4e95835415d967660e1a and 1234567890123456",
             "at 10.0.0.1 or 10.0.0.256, a.b@c.example.org_x@y.example.org", "nothing here", None, "9" * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts * 20)), "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in with_spans(docs).select("doc_id", spans_text(F.col("spans")).alias("s")).collect()}
    assert found[0] == "card:23:39,phone:5:22"
    assert found[1] == "secret:9:29"
    assert found[2] == "email:27:44,email:44:60,ip:3:11"
    assert [found[i] for i in (3, 4, 5)] == ["", "", ""]
    clean = {r["doc_id"]: r["text"] for r in redacted(docs).collect()}
    assert clean[0] == "call <phone> <card> now" and clean[3] == "nothing here" and clean[4] is None
    assert redacted(corpus).columns == corpus.columns and redacted(nothing).count() == 0


def test_personal_data_is_searched_for_once(spark):
    # The address and the phone number are made up for the test.
    texts = ["a@example.org or +1 (269) 555-3296", "\uffffa@example.org\uffff or +1 (269) 555-3296\uffff", "\uffff"]
    found = with_spans(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["text"]: r["s"] for r in found.select("text", spans_text(F.col("spans")).alias("s")).collect()} == dict(zip(
        texts, ["email:0:13,phone:17:34", "email:1:14,phone:19:36", ""]))
    assert "regexp" not in found._jdf.queryExecution().toString()


def test_local_phones_and_short_passwords_are_found(spark):
    # The numbers and credentials are made up for the test.
    texts = {"Tel. 030 1234567 bis 18 Uhr": "Tel. <phone> bis 18 Uhr", "or (509) 555-6973 today": "or <phone> today",
             "password: P@ssw0rd!": "password: <secret>", 'db-user-password="hunter-2$x", ok': 'db-user-password="<secret>", ok',
             "on 2022-07-12 about 1250000 people": None, "the key points of 12.345.678 votes": None,
             "call +1 (269) 555-3296 now": "call <phone> now", "token = 4e95835415d967660e1a": "token = <secret>",
             "die Donaudampfschifffahrt 1 ist": None}
    docs = spark.createDataFrame(list(enumerate(list(texts) * 20)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in redacted(docs).collect()}
    assert [clean[i] for i in range(len(texts))] == [new or old for old, new in texts.items()]


def test_credentials_of_letters_need_no_digit_elsewhere(spark):
    # The credentials are made up for the test.
    texts = ["token = ghp_QwErTyUiOpAsDfGhJkLz", "token = ghp_QwErTyUiOpAsDfGhJkLz in 7", "PASSWORD: Qw$Er!", "no such word"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select(F.size(candidates(F.col("text"))).alias("n")).collect()
    assert [r["n"] for r in found] == [1, 1, 1, 0]


def test_fingerprints_are_equal_for_equal_texts(corpus, nothing):
    found = with_fingerprints(corpus, {"fp": "text"}).withColumn("same", similarity("fp", "fp")).orderBy("doc_id").collect()
    assert found[0]["fp"] == found[1]["fp"] != found[2]["fp"] and found[3]["fp"] == found[4]["fp"]
    assert all(r["same"] == 1 for r in found)
    assert with_fingerprints(nothing, {"fp": "text"}).withColumn("same", similarity("fp", "fp")).count() == 0


def test_shortages_go_to_siblings_before_ancestors():
    assert shares([10, 100, 100], [1, 1, 2], 100) == [10, 30, 60]
    sizes = {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 500}
    assert leaf_budgets(sizes, 120, 1, lambda path, n: 1) == {("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 60}
    assert leaf_budgets(sizes, 300, 1, lambda path, n: 1) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 200}
    assert leaf_budgets({}, 0, 1, lambda path, n: 1) == {}


def test_mixing_reaches_the_budget_of_each_leaf(spark, corpus, nothing):
    rows = [(i, "a b c d e", "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixed(docs, levels=["source"], weight=lambda path, n: 1, share=0.5, epochs=2)
    counts = {r["source"]: r["count"] for r in taken.groupBy("source").count().collect()}
    assert counts == {"small": 400, "big": 600}
    assert taken.where("source = 'small'").groupBy("doc_id").count().where("count <> 2").count() == 0
    again = mixed(docs, levels=["source"], weight=lambda path, n: 1, share=0.5, epochs=2)
    assert sorted(again.collect()) == sorted(taken.collect())
    assert mixed(corpus, levels=["lang", "source"], weight=lambda path, n: n).count() == 12
    assert mixed(nothing, levels=["lang"], weight=lambda path, n: n).count() == 0


def test_toxicity_is_learned_from_labels(spark, corpus, nothing):
    # Made-up words stand for insults.
    rng = np.random.default_rng(3)
    rows = [(i, " ".join([*rng.choice([f"w{chr(97 + k)}ord" for k in range(26)], 30), *(["grumblefoot"] if i % 4 == 0 else [])]),
             int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(labelled, labelled)
    new = spark.createDataFrame([(1, "you grumblefoot"), (2, "you friend"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in scored(new, model).collect()}
    assert found[1] > 0.7 and found[2] < 0.3 and found[3] < 0.3
    assert scored(corpus, model).count() == 12 and scored(nothing, fit(labelled, labelled.limit(0))).count() == 0


def test_voters_put_wrong_labels_right():
    rng = np.random.default_rng(5)
    truth = rng.random(2000) < 0.2
    votes = (rng.random((2000, 8)) < np.where(truth, 0.7, 0.02)[:, None]).astype(float)
    wrong = rng.random(2000) < 0.03
    found = posterior_labels(votes, (truth ^ wrong).astype(int)) > 0.5
    assert (found != truth).sum() < 0.1 * wrong.sum()


def test_labels_beyond_the_sample_are_left_out(spark):
    docs = spark.createDataFrame([(i, "bad" if i % 2 else "good", i % 2) for i in range(200)], "doc_id long, text string, toxic int")
    index, weights = fit(docs, docs, sample=50)
    assert (0, "bad") in index and len(weights) == len(index) + 1


def test_repeated_rows_and_own_columns_stay(spark):
    own = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25)) for i in range(30)]
    footer = " ".join(f"f{chr(97 + k)}" for k in range(20))
    rows = [(i, f"{x}\n{footer}\nat 10.0.0.1", "h", "mine", "own") for i, x in enumerate(own)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string, n_words string, spans string")
    assert judged(docs).where("kept").count() == 60
    for clean in (cleaned(docs), redacted(docs)):
        found = clean.collect()
        assert len(found) == 60 and {(r["n_words"], r["spans"]) for r in found} == {("mine", "own")}
    assert {r["text"] for r in cleaned(docs).collect()} == set(own)
