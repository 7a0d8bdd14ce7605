import corpus_pipeline


def test_all_stages_over_written_documents(spark, tmp_path):
    # Made-up documents: each text but the last comes twice, a footer is on all, and one has an address.
    own = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(26)) for i in range(40)]
    rows = [(i, f"{own[i // 2]}{' at 10.0.0.1' * (i == 4)}\nAll rights reserved", "en", "s", 9) for i in range(79)]
    rows += [(100, None, "en", "s", 0), (101, "too short", None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == set(range(0, 79, 2))
    assert all(r["ids"] for r in found)
