"""Column expressions over arrays of words, used by the operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
BLANKS = r"[\x20\x09-\x0D]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often or in whatever inner function ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of ``text`` in order."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANKS))


def repeated_words(words: Column, window: int) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in ``words``, first ones included.

    Runs are compared by 64-bit hashes. Only where some are equal they are sorted, which brings equal ones together,
    so the work grows with n log n.
    """
    def count(w: Column) -> Column:
        return bound(F.transform(w, lambda x, i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])), repeats)

    def repeats(hashes: Column) -> Column:
        # The last runs are cut short by the end of the text and don't count.
        whole = F.slice(hashes, 1, F.size(hashes) - window + 1)
        return bound(whole, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h),
            bound(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
                  lambda s: bound(starts(s), covered))).otherwise(F.lit(0)))

    def starts(s: Column) -> Column:
        same = lambda r, i: (F.coalesce(F.get(s, i + 1)["h"] == r["h"], F.lit(False))
                             | F.coalesce(F.get(s, i - 1)["h"] == r["h"], F.lit(False)))
        return F.sort_array(F.transform(F.filter(s, same), lambda r: r["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(words) >= window, bound(words, count)).otherwise(F.lit(0)).cast("long")
