import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from eventide.llm import alignment
from eventide.llm.alignment import Aligner, cuts, link_counts, overlaps, token_groups
from eventide.llm.pretokens import received


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return first.read(), second.read()


@pytest.fixture(scope="module")
def plain(files):
    """Aligns whole texts, every token with every other one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True

    def tokens(text):
        raw = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids
        b = second.encode(text)
        sizes_a = [len(first.id_to_token(i)) for i in a]  # a character stands for a byte
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        return (a, sizes_a, b, list(map(len, pieces))) if text and b"".join(pieces) == raw else ([], [], [], [])

    def align(text):
        a, sizes_a, b, sizes_b = tokens(text or "")
        spans_a, spans_b = ([(sum(s[:i]), sum(s[:i + 1])) for i in range(len(s))] for s in (sizes_a, sizes_b))
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        inside = lambda spans, ids, low, high: ",".join(str(x) for x, (s, e) in zip(ids, spans) if low <= s and e <= high)
        groups = [f"{inside(spans_a, a, low, high)}|{inside(spans_b, b, low, high)}" for low, high in zip([0, *cuts], cuts)]
        links = [(x, y) for x, (s, e) in zip(a, spans_a) for y, (t, f) in zip(b, spans_b) if s < f and t < e]
        return a, b, groups, links
    return align


TEXTS = ["Hello, wonderful world", " a", "a ", "a\n b", "two  spaces\tand　more", "x▁y", "<s> </s> <0x0A> <|endoftext|>", "naïve façade 中文 😀", None,
         "", " ", "\x00 b", "antidisestablishmentarianism" * 3, "é ́", "1234567 8.90"]


@pytest.mark.parametrize("block_bytes", [20, 4_000_000])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, files, plain, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    words = ["Unbelievable", "tokenization", "überall", "the", "of", "3.14159", "don't", "!!!", "\n"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(30)] + TEXTS[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = [plain(t) for t in texts]
    counts = Counter(pair for *_, links in expected for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    found = {r["doc_id"]: tuple(r[1:]) for r in link_counts(docs, *files).collect()}
    groups = {r["doc_id"]: r["groups"] for r in token_groups(docs, *files).collect()}
    for i, (a, b, parts, links) in enumerate(expected):
        text = ";".join(parts)
        assert groups[i] == text, texts[i]
        assert found[i] == (len(a), len(b), len(parts), len(links), sum(counts[p] == highest[p[0]] for p in links),
                            sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
    assert len(found) == len(texts)


def test_cuts_and_overlaps():
    ends_a, ends_b = [2, 5, 6, 9], [3, 4, 6, 7, 9]
    assert cuts(ends_a, ends_b) == ([3, 4], [3, 5])
    a, b, _ = overlaps(np.array(ends_a), np.array(ends_b))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (1, 0), (1, 1), (1, 2), (2, 2), (3, 3), (3, 4)]


def test_odd_tables(corpus, nothing, files):
    found = link_counts(corpus.union(corpus), *files).collect()
    assert len(found) == 24 and {r["n_links"] for r in found if r["doc_id"] in (3, 4)} == {0}
    assert link_counts(nothing, *files).count() == 0


def test_a_later_job_does_not_add_to_a_workers_memory(files):
    pickled = cloudpickle.dumps(Aligner(*files))
    first = received(SimpleNamespace(value={"pickled": pickled}))
    found = first([" some", " words"])
    assert first.known
    second = received(SimpleNamespace(value={"pickled": pickled}))
    assert not first.known and second([" some", " words"]) == found
    assert first.second is second.second and first.first.tokenizer is second.first.tokenizer
