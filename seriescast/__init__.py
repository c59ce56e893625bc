"""PySpark DataFrame jobs for temperature forecasting across any number of time series.

The package is layered, with each layer building on those listed before it:

- ``functions``: column expressions.
- ``sources``: readers, explicit schemas and output tables.
- ``operators``: DataFrame transformations.
- ``jobs`` and ``streaming``: entry points that take inputs and an output directory.
- ``plans``: named queries over a directory of input tables.

The optional ``llm`` package preprocesses text corpora. It depends on the layers above, but none of them depend on it.
"""

__version__ = "0.1.0"
