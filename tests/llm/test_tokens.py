import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from eventide.llm.byte_pairs import Merges, decoded, encoded, merged, read_ranks
from eventide.llm.pretokens import WORDS, Encoder, received
from eventide.llm.tables import small_batches
from eventide.llm.token_shards import Tokenized, shard_documents, write_shards
from eventide.llm.wavelet import WaveletMatrix


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_tiktoken_and_decodes_to_the_text(corpus, nothing, ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in corpus.collect()}
    found = decoded(encoded(corpus, ranks), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        assert list(r["ids"]) == known.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]
        assert r["score"] == "mine"
    assert encoded(nothing, ranks).count() == 0


@pytest.mark.parametrize("word", ["a" * 300_000, "".join(random.Random(5).choices("aeinrst", k=300_000)), "ab", "é" * 99])
def test_long_words_equal_tiktoken(word, ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    assert merged(word.encode(), ranks) == known.encode_ordinary(word)


def test_words_end_where_the_tokenizer_ends_them(ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", "The", "don't", "'s", " ", "  ", "\n", "\n\n", "\t", ".", ",", "!!", "é", "12", "²", "中", "\u3000", "\x85", "_", "😀"]
    made = random.Random(3)
    texts = ["".join(made.choices(parts, k=made.randrange(30))) for _ in range(3000)]
    ids, ends = Encoder(Merges(ranks)).texts(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [known.encode_ordinary(t) for t in texts]


def test_shards_hold_every_documents_ids_in_order(corpus, nothing):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer, start = Tokenizer.from_str(content), 0
    found = shard_documents(write_shards(corpus, content, end_id=2)).orderBy("doc_id").collect()
    for r, doc in zip(found, corpus.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc["doc_id"], start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert shard_documents(write_shards(nothing, content)).count() == 0


def test_a_later_job_does_not_add_to_a_workers_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pickled = cloudpickle.dumps(Encoder(Tokenized(file.read())))
    texts = pa.array(["some words to remember", "", "and  some\nmore"])
    first = received(SimpleNamespace(value={"pickled": pickled}))
    ids = first.texts(texts)[0].tolist()
    assert first.known
    second = received(SimpleNamespace(value={"pickled": pickled}))
    assert not first.known and second.texts(texts)[0].tolist() == ids
    assert first.encode.tokenizer is second.encode.tokenizer


def test_few_rows_at_once_go_to_python(spark):
    def sizes():
        rows = spark.range(0, 5000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
        return [r["n"] for r in rows.collect()]

    before = sizes()
    with small_batches(spark):
        assert max(sizes()) <= 2000 and sum(sizes()) == 5000
    assert sizes() == before


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 700])
def test_wavelet_matrix_against_lists(size):
    ids = random.Random(size).choices([0, 1, 5, 6, 31], k=size)
    matrix = WaveletMatrix(WaveletMatrix.pack(np.array(ids, dtype=np.uint32), 5))
    assert matrix.ids().tolist() == ids and [matrix.access(i) for i in range(size)] == ids
    for value in (0, 5, 7, 31, 40):
        places = [i for i, x in enumerate(ids) if x == value]
        assert matrix.count(value) == len(places)
        assert [matrix.select(value, k) for k in range(len(places))] == places
        assert matrix.rank(value, size // 2) == sum(i < size // 2 for i in places)
