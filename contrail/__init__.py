"""contrail: flight-operations analytics on Spark.

Layers, each a set of DataFrame-to-DataFrame functions with I/O only at the edges:

* ``sources``   - reading tables, delivered CSV lines, the catalog and JDBC.
* ``functions`` - column expressions (rounding, NaN handling, ratios, dates).
* ``operators`` - the KPI, question, quality, sketch, graph and upsert operators.
* ``models``    - distributed least squares and seasonal forecasts.
* ``llm``       - preparing text for language-model training.
* ``plans``     - runnable jobs over a folder of tables: Bronze, Silver, Gold and the analyses.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's task functions by value, so Python workers need not
    have the package installed (the same effect as shipping it with --py-files)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
