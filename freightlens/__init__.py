"""freightlens: parcel and freight analytics as composable Spark DataFrame operators.

Layout:

- ``sources``: declared table schemas, readers, writers and schema checks.
- ``functions``: column-level helpers (safe arithmetic, time, geography, formatting).
- ``operators``: pure ``DataFrame -> DataFrame`` business operators, one module per domain.
- ``ml``: the shared MLlib pipeline builder used by every model.
- ``streaming``: the vehicle-status monitor, as a batch form and a Structured Streaming query.
- ``plans``: runnable jobs taking ``(spark, data_dir)``; they load tables and compose operators.
"""

__version__ = "0.1.0"
