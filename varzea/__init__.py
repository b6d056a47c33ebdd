"""Football match analytics on Apache Spark.

The package turns stored listing and match-statistics pages and landed JSON
feeds into layered tables (raw, bronze, silver, gold) and computes standings,
team performance, expected-goals analysis, head-to-head records and attack and
defence metrics from them.

Modules:

* ``functions``  - column expressions: text, slugs, dates, numbers, rounding.
* ``sources``    - readers and writers for feed tables and JSON landing files.
* ``operators``  - DataFrame -> DataFrame steps (extraction, layers, gold, reports).
* ``plans``      - jobs over a data folder that read feeds, run operators and write tables.
* ``streaming``  - Structured Streaming versions of the layer and gold jobs.
"""

__version__ = "0.1.0"
