"""Quality rules over words and lines, with lines that recur across the documents of a host taken out.

A line is normalised and hashed, and the distinct documents of its host that hold it are counted. Lines above the
limit are boilerplate. They are removed, and a document of which almost nothing or too few words are left is rejected.

Copies of one document must not make its own lines look like boilerplate. Documents with the same set of lines
therefore count as one.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import bound, repeated_words, words_of
from eventide.llm.tables import saved, with_new_text

# Characters that mark up or decorate text.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of its words, symbols and repetitions, and ``base_failed``: the rules on them.

    A document fails with fewer than ``MIN_WORDS`` words, or if over ``MAX_REPEATED_PERCENT`` percent of its words lie
    in runs of ``REPEAT_WINDOW`` words that occur twice or more in it. A null text counts as empty, and fails.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("_m", bound(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words, REPEAT_WINDOW).alias("n_repeat_words"))))
    return (counted.withColumns({
        "n_words": F.col("_m.n_words"), "word_chars": F.col("_m.word_chars"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_m.n_repeat_words"),
    }).drop("_m").withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                             | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def line_hashes(text: Column, host: Column) -> Column:
    """For each line of ``text`` its hash with the host, without regard to numbers and the amount of white space.

    Null for a line without words.
    """
    plain = F.regexp_replace(F.regexp_replace(text, r"[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]{2,}", " ")
    return F.transform(F.split(plain, "\n"), lambda line: bound(
        F.btrim(line, F.lit(" \t\x0b\x0c\r")), lambda x: F.when(x != "", F.xxhash64(host, x))))


def document_lines(docs: DataFrame, host: str) -> DataFrame:
    """(doc_id, text_hash, row, host, line, chars, words, content): a row for each line with words, kept on shared storage.

    ``content`` is a hash of the document's whole set of lines, and so the same for copies; ``row`` numbers the rows.
    """
    text, hosts = F.coalesce(F.col("text").cast("string"), F.lit("")), F.col(host).cast("string")
    sizes = F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(line).alias("chars"), F.size(words_of(line)).alias("words")))
    lines = F.arrays_zip(line_hashes(text, hosts).alias("line"), sizes.alias("sizes"))
    found = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("row"),
                        hosts.alias("host"), lines.alias("lines"))
    content = F.xxhash64(F.array_sort(F.array_distinct(F.array_compact("lines.line"))))
    # An outer explode: a plain one would compute the lines once more to look for empty arrays first.
    rows = (found.select("doc_id", "text_hash", "row", "host", "lines", content.alias("content"))
            .select("doc_id", "text_hash", "row", "host", "content", F.explode_outer("lines").alias("x"))
            .where("x.line is not null"))
    return saved(rows.select("doc_id", "text_hash", "row", "host", "x.line", "x.sizes.chars", "x.sizes.words", "content"), "lines")


def common_lines(lines: DataFrame, *, max_percent: float, min_documents: int) -> DataFrame:
    """(line): hashes of lines in over ``max_percent`` of a host's documents, and in ``min_documents`` at least.

    Documents with the same set of lines count once, among those with the line and in the host alike. Documents
    without words don't count.
    """
    hosts = (lines.groupBy("host", "content").agg(F.lit(1)).groupBy(F.col("host").alias("of"))
             .agg(F.count("*").alias("all")))
    counts = (lines.groupBy("host", "line", "content").agg(F.lit(1)).groupBy("host", "line")
              .agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents))
    return (counts.join(hosts, F.col("host").eqNullSafe(F.col("of")))
            .where(100 * F.col("documents") > max_percent * F.col("all")).select("line"))


def _losses(docs: DataFrame, host: str, max_percent: float, min_documents: int) -> DataFrame:
    """(doc_id, text_hash, _lines, _lost, _chars, _words) of documents with common lines: their number, hashes, characters
    and words. Repeated rows of a document count once."""
    lines = document_lines(docs, host)
    common = common_lines(lines, max_percent=max_percent, min_documents=min_documents)
    rows = lines.join(common, "line").groupBy("doc_id", "text_hash", "row").agg(
        F.count("*").alias("_lines"), F.collect_set("line").alias("_lost"), F.sum("chars").alias("_chars"),
        F.sum("words").alias("_words"))
    return rows.drop("row").dropDuplicates(["doc_id", "text_hash"])


def _enough_left(chars: Column, words: Column, min_left_percent: int) -> Column:
    """Whether enough of a text's ``chars`` and ``words`` is outside its common lines."""
    return ((100 * (chars - F.coalesce("_chars", F.lit(0))) >= min_left_percent * chars)
            & (words - F.coalesce("_words", F.lit(0)) >= MIN_WORDS))


def judged(docs: DataFrame, *, host: str = "source", max_percent: float = 2.0, min_documents: int = 10,
           min_left_percent: int = 10) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, n_common_lines,
    n_common_chars, kept) for every document.

    ``kept`` is false if the rules on the text itself fail (:func:`text_measures`), or if under ``min_left_percent``
    percent of the characters or under ``MIN_WORDS`` words are outside common lines (:func:`common_lines`). Null texts
    have no words and aren't kept; a null host is a host. Repeated rows are judged alike, a row each.
    """
    lost = _losses(docs, host, max_percent, min_documents).drop("_lost")
    measures = text_measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(F.length("text"), F.lit(0)).alias("_all"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash"))
    return (measures.join(lost, ["doc_id", "text_hash"], "left")
            .withColumns({"n_common_lines": F.coalesce("_lines", F.lit(0)),
                          "n_common_chars": F.coalesce("_chars", F.lit(0))})
            .withColumn("kept", ~F.col("base_failed") & _enough_left(F.col("_all"), F.col("n_words"), min_left_percent))
            .drop("_all", "_lines", "_chars", "_words", "text_hash"))


def cleaned(docs: DataFrame, *, host: str = "source", max_percent: float = 2.0, min_documents: int = 10,
            min_left_percent: int = 10) -> DataFrame:
    """The kept documents with their common lines removed from ``text``, and all their other columns as they were.

    ``n_chars``, if there is such a column, is set to the new length. Other lines stay as they are. See
    :func:`judged` for what is kept.
    """
    lost = _losses(docs, host, max_percent, min_documents).drop("_lines")
    # The caller's columns stay apart, as some may be named like new ones.
    own = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", F.col("text").cast("string"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash"),
                      F.col(host).cast("string").alias("_host"))
    kept = (text_measures(own).where("not base_failed").join(lost, ["doc_id", "text_hash"], "left")
            .where(_enough_left(F.length("text"), F.col("n_words"), min_left_percent)))
    left = bound(line_hashes(F.col("text"), F.col("_host")), lambda h: F.filter(
        F.split("text", "\n"), lambda x, i: ~F.coalesce(F.array_contains("_lost", F.get(h, i)), F.lit(False))))
    text = F.when(F.col("_lost").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return with_new_text(kept.select("_row", text.alias("text")), docs)
