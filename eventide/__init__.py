"""eventide: keyed event analytics on Spark DataFrames and Structured Streaming.

The library turns account-transaction streams and their side tables into running totals, event-time and
processing-time windows with watermarks and late-data handling, per-key baselines and state, first-seen
deduplication, as-of lookups against updating tables, stream merging, and relational/topic/text input and output.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes with ``df.transform``. Ordered
("in arrival order") computations are expressed as distributed two-level scans (:mod:`eventide.operators.scan`),
so neither a global watermark nor a hot key ends up in one task.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions and processor classes with each task, so executors need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_pickle_by_value()
