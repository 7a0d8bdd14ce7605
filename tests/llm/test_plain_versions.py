"""Operators against plain versions that follow their definitions text by text."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.fingerprints import BUCKETS, digest, likeness
from eventide.llm.line_quality import judged
from eventide.llm.personal_data import spans_text, with_spans
from eventide.llm.url_rules import with_verdicts

BLANKS = " \t\n\x0b\x0c\r"


def made_texts(parts: list[str], count: int, longest: int) -> list[str]:
    """Texts put together from ``parts`` at random."""
    made = random.Random(11)
    return ["".join(made.choices(parts, k=made.randrange(longest))) for _ in range(count)]


def test_text_measures(spark):
    texts = made_texts(["a ", "b ", "c", "é", " ", "\n", "\t", "#", "a b a b c d e f g ", "|>", "one line\n", "\x0b", " "], 300, 60)
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in judged(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        r = found[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_patterns_of_personal_data(spark):
    # The addresses and numbers are made up for the test.
    texts = made_texts(["a.b@c.example", "@", ".", " ", "-", "10.0.0.1", "256.1.1.1", "+1 (555) 010-0199", "4111 1111 1111 1111",
                        "4111111111111112", "é", "x", "+", "7", "\n", ", "], 300, 9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: set(filter(None, r["s"].split(","))) for r in
             with_spans(docs).select("doc_id", spans_text(F.col("spans")).alias("s")).collect()}
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    for i, text in enumerate(texts):
        fixed = {f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, holds) in kinds.items()
                 for m in re.finditer(pattern, text) if holds(m.group())}
        assert fixed <= found[i], text


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/": "block"}
    made = random.Random(7)
    urls = [f"https://{made.choice(['', 'www.', 'a.', 'not'])}{made.choice(['example.net', 'EXAMPLE.com', 'org', 'a.org', 'net'])}"
            f"{made.choice(['', '/', '/en', '/en/', '/de/x', '/fr/?q=/en/', '?/en/', '#/de/'])}" for _ in range(400)]
    found = with_verdicts(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    for r in found:
        host, path = re.fullmatch(r"https://([^/?#]*)([^?#]*).*", r["url"]).groups()
        fitting = [rule for rule in rules for h, _, p in [rule.partition("/")]
                   if f".{host.lower()}".endswith(f".{h}") and path.startswith(f"/{p}")]
        rule = max(fitting, key=lambda x: (x.partition("/")[0].count("."), len(x)), default=None)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host.lower(), path, rule, rules.get(rule, "allow"))


def test_digests_hold_quartiles_of_bucket_counts():
    for text in ["", "a", "ab", "é" * 50, *made_texts(["the ", "cat ", "sat ", "on ", "a mat. "], 20, 900)]:
        raw = b"\0\0" + text.encode()
        counts = Counter((int.from_bytes(raw[i:i + 3], "big") * 2654435761 % 2**32) >> 22 for i in range(len(raw) - 2))
        every = sorted(counts[b] for b in range(BUCKETS))
        limits = [every[BUCKETS * k // 4] for k in (1, 2, 3)]
        codes = [sum(counts[b] > limit for limit in limits) for b in range(BUCKETS)]
        assert [digest(text)[1 + b // 4] >> 2 * (b % 4) & 3 for b in range(BUCKETS)] == codes


def test_unrelated_short_texts_are_far_apart():
    def alike(one: str, other: str) -> float:
        return likeness(*(np.frombuffer(digest(t), dtype=np.uint8)[None] for t in (one, other)))[0]

    assert alike("seven wizards mix a potion", "the train leaves at noon") < 0.6
    assert alike("seven wizards mix a potion", "seven wizards mix a lotion") > 0.8
    assert alike("", "") == 1 and alike("", "the train leaves at noon") < 0.1
