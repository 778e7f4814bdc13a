"""kpiforge: product analytics as composable Spark DataFrame operators.

Sub-packages:

* ``sources``   - explicit schemas, table readers and writers (outbox, partitioned tables).
* ``functions`` - column expressions and small numeric helpers (distributions, STL kernel).
* ``operators`` - the analytics operators, each taking and returning DataFrames.
* ``plans``     - runnable jobs: read tables from a folder, run operators, write results.
* ``streaming`` - Structured Streaming versions of the bucket counts and alert jobs.
"""

__version__ = "0.1.0"
