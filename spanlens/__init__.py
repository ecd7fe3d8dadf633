"""spanlens: named-entity corpus analytics on Spark.

The library turns annotated biomedical corpora into clean entity tables and
training sets, matches phrase dictionaries against documents and article
streams, trains and evaluates a class-weighted token tagger, and builds
extraction records, all as DataFrame jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy."""
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
