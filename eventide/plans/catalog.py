"""Every job by name, for the command line and for schedulers that look jobs up by name."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import balances, event_time, lines, live, products, profiles, rules, shared, topic, transactions

_MODULES = (event_time, transactions, profiles, rules, balances, lines, topic, products, shared, live)
# Helpers that share the (spark, tables_dir) signature but are building blocks, not jobs.
_NOT_JOBS = {"transactions", "keyed", "profiles", "rule_updates", "balance_records", "line_feed", "topic_messages",
             "products", "latest_dimension", "write_validated", "export_tuple_lines", "write_late_rows",
             "write_parsed", "write_alerts", "insert_records"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, tables_dir) returning the job's result."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_")
                    and name not in _NOT_JOBS and _takes_spark_and_dir(fn)):
                found[name] = fn
    return dict(sorted(found.items()))


def _takes_spark_and_dir(fn) -> bool:
    import inspect

    try:
        params = list(inspect.signature(fn).parameters.values())
    except (TypeError, ValueError):
        return False
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "base_dir"]
