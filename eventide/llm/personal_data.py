"""Personal data in texts: fixed patterns, and a span classifier trained by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers. They miss numbers that stand
beside each other, and don't know credentials. So every string that could be a number or a credential is a candidate,
on which several labelers vote: regular expressions for its shape, a gazetteer of words that introduce such data, and
its context. Expectation-maximisation over all votes of the corpus estimates how reliable each labeler is, without any
labelled text. The classifier is then trained on the labels that follow from these estimates, and decides on each
candidate.

Only the counts of equal votes leave the executors; their number is bounded by the number of possible votes. No Python
runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import bound
from eventide.llm.tables import saved, with_new_text

# Kinds in the order in which spans are listed; fixed patterns exist for the first four.
KINDS = ("email", "ip", "card", "phone", "secret")

# A pattern that may start anywhere in a run of characters would try every start of a long run that holds no match.
# These start where a run starts, or where the match before ended, which finds the same matches. Repetitions whose end
# can't move are possessive, so that long matches need no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?:(?<=\G[0-9])|(?<![0-9][0-9]))[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every match of a pattern holds; texts without it need no search.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Words, in several languages, that stand before credentials, phone numbers and cards.
GAZETTEER = ("password", "passwd", "passwort", "contraseña", "passe", "pwd", "token", "secret", "key", "apikey",
             "auth", "bearer", "phone", "tel", "telefon", "téléphone", "teléfono", "mobile", "call", "fax",
             "card", "karte", "carte", "tarjeta", "visa", "iban")
# What the labelers judge: phone numbers and cards of the usual shapes, other groups of 7 to 15 digits, what stands after
# a word of the gazetteer up to the next blank, closing quote, tag or assignment, and long strings of letters and digits, but not of digits alone.
CANDIDATES = (r"\+[0-9]{1,3}[\x20-]?\(?[0-9]{2,4}\)?[\x20-]?[0-9]{3,4}[\x20-]?[0-9]{4}(?![0-9])"
              r"|[0-9](?<![0-9][0-9])[0-9]{3}[\x20-]?(?:[0-9]{4}[\x20-]?){2}[0-9]{4}(?![0-9])"
              r"|[0-9(](?<![\p{L}\p{N}+/_-].)(?<![0-9][.,].)(?:(?<=\()[0-9])?(?:[\x20()./-]{0,2}[0-9]){6,14}(?![\p{L}\p{N}+/_-]|[.,][0-9])"
              r"|[^\s:=>\"'.,;()\]}](?<=[^\p{L}\p{N}_/+-].)(?<=(?<!\p{L})(?i:" + "|".join(GAZETTEER) + r")[^\p{L}\p{N}_/+-]{1,4}.)"
              r"(?:(?![\"'](?![\p{L}\p{N}])|<[/A-Za-z]|[&,;][\"']?[\w-]++[\"']?[=:])\S)*+"
              r"|(?![0-9]{20,}+(?![A-Za-z+/_-]))[A-Za-z0-9+/_-](?:(?<=\G.)|(?<![A-Za-z0-9+/_-].))[A-Za-z0-9+/_-]{15,}+")
# What every candidate holds, or has before it.
SIGNS = (r"[0-9]|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16}|(?<!\p{L})(?i:" + "|".join(GAZETTEER) + r")[^\p{L}\p{N}_/+-]")
# Numbers that are dates or rows of single digits; and those that look like amounts or addresses, if nothing introduces them.
DATES = (r"^(?:19|20)[0-9]{2}(?:[^0-9]|[01][0-9][0-3][0-9]$)|[^0-9](?:19|20)[0-9]{2}$"
         r"|(?:^|[^0-9.])[0-9][^0-9]+[0-9](?:[^0-9.]|$)")
AMOUNTS = r"^[0-9]{1,3}(?:[\x20.][0-9]{3})+$|^[0-9]+(?:\.[0-9]+){3}$"
LOCAL_PHONES = r"^\([0-9]{2,5}\)|^0[0-9]+[^0-9]|^(?:1[^0-9])?[0-9]{3}[^0-9][0-9]{3}[^0-9][0-9]{4}$"
LABELERS = ("shape", "gazetteer", "assigned", "mixture", "alone")
CONTEXT = 24
# A code point that no character has.
MARK = "\uFFFF"


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: (start, end, match, before), in code points, ``end`` exclusive.

    ``before`` is the end of the text before the match, at most back to the start of the match before it.
    """
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def place(parts: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
                            lambda i: F.struct(F.get(parts, i).alias("match"), F.get(parts, i - 1).alias("gap")))

        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["match"])
            span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"),
                            F.right(F.concat(state["last"], F.right(pair["gap"], F.lit(CONTEXT))), F.lit(CONTEXT)).alias("before"))
            return F.struct(end.alias("at"), F.right(pair["match"], F.lit(CONTEXT)).alias("last"), F.concat(state["spans"], F.array(span)).alias("spans"))

        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), empty.alias("spans")), step, lambda s: s["spans"])

    # Gaps and matches in turn. One search marks all matches; a text that holds the mark itself is searched twice.
    marked = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK)
    twice = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.flatten(F.zip_with(
        F.split(text, pattern), found, lambda gap, match: F.array(gap, F.coalesce(match, F.lit(""))))))
    return bound(F.when(text.contains(MARK), F.slice(twice, 1, F.size(twice) - 1)).otherwise(marked),
                 lambda parts: F.when(F.size(parts) > 2, place(parts)).otherwise(empty))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: bound(
        d.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return bound(_digits(match), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _fixed(text: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind")
    valid = F.filter(located(text, PATTERNS[kind]), lambda m: _valid(kind, m["match"]))
    spans = F.transform(valid, lambda m: F.struct(number, m["start"].alias("start"), m["end"].alias("end")))
    return F.when(text.contains(HINTS[kind]), spans).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>"))


def fixed_spans(text: Column) -> Column:
    """Spans (kind, start, end) of the fixed patterns, kinds as numbers into ``KINDS``, ordered by kind and start."""
    return F.concat(*[_fixed(text, kind) for kind in PATTERNS])


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def candidates(text: Column) -> Column:
    """Candidate spans with their votes: kind, start, end, telling, and a column of -1, 0 or 1 for each of ``LABELERS``.

    ``telling`` ones have a shape that is rare by chance, and teach how reliable the labelers are. Dates, amounts and
    the words after a word of the gazetteer can outnumber all personal data, and would hide it.
    """
    def voted(m: Column) -> Column:
        # Punctuation after a credential isn't part of it.
        match, before = F.rtrim(m["match"], F.lit(".,;:)]}\"'")), F.lower(m["before"])
        digits = F.length(_digits(match))
        local = match.rlike(r"^[0-9\x20()./-]+$") & digits.between(7, 15)
        number, phone = ~local & (F.length(match) >= 16) & match.rlike(r"^[0-9\x20-]+$"), match.startswith("+")
        introduced = before.rlike(r"(?:^|[^\p{L}])(?:" + "|".join(GAZETTEER) + r")[^\p{L}]{1,4}$")
        other = match.rlike(DATES) | (match.rlike(AMOUNTS) & ~introduced)
        votes = {
            "shape": _vote(phone | F.when(local, match.rlike(LOCAL_PHONES) & ~other).when(number, passes_luhn(_digits(match))).otherwise(
                match.rlike("^(?:AKIA|ASIA)[A-Z0-9]{16}$|^[0-9a-f]{16,}$|^(?:gh[pousr]|sk|pk|xox[bp])[_-]")),
                number | F.when(local, other).otherwise(
                    match.rlike(r"^\p{L}?[\p{Ll}/_'’-]+[!?…]*$|^\p{Lu}{1,15}$"))),
            "gazetteer": _vote(introduced, F.lit(False)),
            # Amounts are seldom introduced, so a bare number needs a word or a sign before it.
            "assigned": _vote(m["before"].rlike(r"[=:][\x20]?[\"']?$"), m["before"].rlike(r"[\p{L}]$") | (local & ~introduced)),
            "mixture": _vote(~phone & ~number & ~local & (digits < F.length(match)) & (
                (digits >= 2) | match.rlike(r"^(?=.*[0-9])(?=.*\p{L}).*[^\p{L}\p{N}/_+-]")), digits == 0),
            "alone": _vote(m["before"].rlike(r"(?:^|[\s\"'=:(])$"), m["before"].rlike(r"[\p{L}\p{N}/.-]$")),
        }
        kind = F.when(phone | local, KINDS.index("phone")).when(number, KINDS.index("card")).otherwise(KINDS.index("secret"))
        return F.struct(kind.alias("kind"), m["start"].alias("start"),
                        (m["start"] + F.length(match)).alias("end"),
                        (phone | (~local & match.rlike(r"^[A-Za-z0-9\x20+/_-]{16,}$"))).alias("telling"), *[v.alias(k) for k, v in votes.items()])
    # The pattern is slow to search with; most texts have no sign of a candidate, which is quicker to see.
    return bound(F.when(text.rlike(SIGNS), text).otherwise(""),
                 lambda t: F.transform(located(t, CANDIDATES), voted))


def reliabilities(votes: dict[tuple[int, ...], int], rounds: int = 50
                  ) -> tuple[float, list[dict[int, tuple[float, float]]], dict[tuple[int, ...], float]]:
    """Expectation-maximisation over counted votes.

    Returns the share of personal data among the candidates, for each labeler and vote its probability on other and on
    personal data, and for each combination of votes the probability that it is personal data. A prior as heavy as a
    tenth of the votes holds that labelers are right more often than not; without it the two classes could be any.
    """
    prior = 0.5 + 0.1 * sum(votes.values())
    label = {v: min(0.95, max(0.05, 0.5 + sum(v) / (2 * len(v)))) for v in votes}
    share, tables = 0.5, []
    for _ in range(rounds):
        mass = [1 + sum(n * (1 - label[v]) for v, n in votes.items()), 1 + sum(n * label[v] for v, n in votes.items())]
        share = mass[1] / sum(mass)
        tables = []
        for j in range(len(LABELERS)):
            sums = {-1: [prior, 0.5], 0: [0.5, 0.5], 1: [0.5, prior]}
            for v, n in votes.items():
                sums[v[j]][0] += n * (1 - label[v])
                sums[v[j]][1] += n * label[v]
            total = [sum(s[y] for s in sums.values()) for y in (0, 1)]
            tables.append({x: (s[0] / total[0], s[1] / total[1]) for x, s in sums.items()})
        for v in votes:
            odds = math.log(share / (1 - share)) + sum(math.log(t[x][1] / t[x][0]) for t, x in zip(tables, v))
            label[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return share, tables, label


def train(votes: dict[tuple[int, ...], int], rounds: int = 400) -> list[float]:
    """Weights (the last is the constant) of a logistic classifier of votes, trained on their estimated labels.

    Without any votes the weights are those of a majority vote.
    """
    if not votes:
        return [1.0] * len(LABELERS) + [-1.0]
    label = reliabilities(votes)[2]
    # A combination weighs by the root of its count, so that one frequent kind of candidate doesn't rule alone.
    heavy = {v: math.sqrt(n) for v, n in votes.items()}
    total = sum(heavy.values())
    weights = [0.0] * (len(LABELERS) + 1)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for v, n in heavy.items():
            x = (*v, 1)
            miss = 1 / (1 + math.exp(-sum(w * a for w, a in zip(weights, x)))) - label[v]
            for j, a in enumerate(x):
                slope[j] += n / total * miss * a
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def fitted(found: DataFrame) -> list[float]:
    """The classifier's weights, from the votes on all telling ones of the ``candidates`` in ``found``."""
    each = found.select(F.explode("candidates").alias("c"))
    rows = each.where("c.telling").groupBy(*[F.col(f"c.{x}") for x in LABELERS]).count().collect()
    return train({tuple(r[:-1]): r[-1] for r in rows})


def all_spans(found: Column, fixed: Column, weights: list[float]) -> Column:
    """The ``fixed`` spans and those of the ``found`` candidates that the classifier accepts and that overlap none of them, in order."""
    def accepted(c: Column) -> Column:
        score = sum((F.lit(w) * c[x] for x, w in zip(LABELERS, weights)), F.lit(weights[-1]))
        # Whatever else speaks for it, a card number has a right check digit, and a date is no phone number.
        sound = F.when(c["kind"] == KINDS.index("card"), c["shape"] > 0).otherwise(
            (c["kind"] != KINDS.index("phone")) | (c["shape"] >= 0))
        return (score > 0) & sound & ~F.exists(fixed, lambda f: (f["start"] < c["end"]) & (c["start"] < f["end"]))
    added = F.transform(F.filter(found, accepted), lambda c: F.struct(c["kind"], c["start"], c["end"]))
    return F.sort_array(F.concat(fixed, added))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fixed_spans`` and ``spans``: arrays of (kind, start, end), kinds as numbers into ``KINDS``.

    A null or empty text has no spans. Equal texts get equal spans; all other columns and repeated rows stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Searching the texts is nearly all of the work, so what it finds is kept for both training and judging. The
    # caller's columns stay apart, as some may be named like new ones.
    found = saved(docs.select(F.struct(*docs.columns).alias("_row"), F.sort_array(fixed_spans(text)).alias("fixed_spans"),
                              candidates(text).alias("candidates")), "personal-data")
    spans = all_spans(F.col("candidates"), F.col("fixed_spans"), fitted(found))
    return found.select("_row.*", "fixed_spans", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Of overlapping spans the first gives the name. ``n_chars``, if there is such a column, is set to the new length.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.get(names, s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate(ordered, start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    # The caller's columns stay apart, as some may be named like new ones.
    found = with_spans(docs.select(F.struct(*docs.columns).alias("_row"), "text"))
    out = found.select("_row", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("text"))
    return with_new_text(out, docs)
