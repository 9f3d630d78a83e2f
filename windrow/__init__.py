"""windrow: windowed event processing on Spark DataFrames and Structured Streaming.

The library is a set of functions from DataFrame to DataFrame (composable with
``df.transform``) plus Column helpers.  Sub-packages:

- ``functions``  Column expressions: tokenizers, grid cells, distances, parsers.
- ``operators``  Relational, ordering, windowing and keyed-scan operators.
- ``sources``    Readers and writers: text, delimited, ride wire format, car
                 lines, status JSON, message-topic records, search documents.
- ``plans``      End-to-end jobs (rides, cars, words, posts, web logs, order
                 reports, graphs, latency logs).
- ``streaming``  Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value into Python tasks.

    Executors then run the pandas/Arrow steps without the package being
    installed on them; shipping it with ``--py-files`` works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
