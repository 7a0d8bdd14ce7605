import os

from eventide.session import scratch_path
from eventide.sources.keyed_table import KeyedTable, merge_stream


def table(spark, buckets=4):
    return KeyedTable(spark, scratch_path(spark, "keyed-table"), "key string, n long", "key", buckets)


def rows(df):
    return {r["key"]: r["n"] for r in df.collect()}


def files_of(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, names in os.walk(path) for f in names}


def test_merges_touch_only_their_buckets(spark):
    stored = table(spark)
    assert rows(stored.rows()) == {} and not stored.has("one")
    first = spark.createDataFrame([(f"k{i}", i) for i in range(50)] + [(None, 1)], "key string, n long")
    assert stored.merge("one", first) and not stored.merge("one", first)
    before = files_of(f"{stored.path}/rows")
    assert stored.merge("two", spark.createDataFrame([("k7", 700)], "key string, n long"))
    after = files_of(f"{stored.path}/rows")
    assert before.items() <= after.items()
    assert len({os.path.dirname(f) for f in after.keys() - before.keys() if "key_bucket=" in f}) == 1
    assert rows(stored.rows()) == {f"k{i}": 700 if i == 7 else i for i in range(50)}


def test_a_stopped_merge_leaves_no_trace(spark, monkeypatch):
    stored = table(spark)
    update = lambda n: spark.createDataFrame([("a", n)], "key string, n long")
    stored.merge("one", update(1), emitted=update(10))
    # Made up: the run ends after the rows are written and before the merge is recorded.
    monkeypatch.setattr(type(stored), "_bucket", lambda self: (_ for _ in ()).throw(KeyboardInterrupt))
    try:
        stored.merge("two", update(2), emitted=update(20))
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    update(20).write.parquet(f"{stored.path}/results/merge=unrecorded")
    assert rows(stored.rows()) == {"a": 1} and rows(stored.results("key string, n long")) == {"a": 10}
    again = KeyedTable(spark, stored.path, "key string, n long", "key", 4)
    assert again.has("one") and rows(again.rows()) == {"a": 1}
    assert stored.merge("two", update(2)) and rows(stored.rows()) == {"a": 2}
    stored.merge("three", update(3).limit(0), emitted=update(30))
    assert sorted(r["n"] for r in stored.results("key string, n long").collect()) == [10, 30]


def test_a_stream_goes_on_after_a_stop(spark):
    stored, base = table(spark), scratch_path(spark, "keyed-stream")
    add = lambda part: spark.createDataFrame(part, "key string, n long").coalesce(1).write.mode("append").parquet(f"{base}/in")
    fails = [True]

    def step(batch, known):
        if fails.pop():
            raise RuntimeError("stopped")  # made up
        sums = batch.union(known).groupBy("key").sum("n").toDF("key", "n")
        return batch, sums.join(batch.select("key").distinct(), "key", "left_semi")

    def run():
        stream = spark.readStream.schema("key string, n long").option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        merge_stream(stream, stored, f"{base}/checkpoint", step)

    add([("a", 1), ("b", 2)])
    add([("a", 10)])
    try:
        run()
        raise AssertionError("the run should have stopped")
    except Exception as error:
        assert "stopped" in str(error)
    fails.extend([False] * 9)
    run()
    add([("b", 100)])
    run()
    assert rows(stored.rows()) == {"a": 11, "b": 102} and stored.results("key string, n long").count() == 4
