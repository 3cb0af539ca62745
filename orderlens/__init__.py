"""orderlens: sales, manufacturing and campus analytics as Spark DataFrame jobs.

Modules:

* ``orderlens.sources``   - declared table schemas, scans, document and CSV files, sinks;
* ``orderlens.functions`` - money, text and calendar column expressions;
* ``orderlens.operators`` - rankings, list aggregation, pivots, coverage, hierarchies, data checks;
* ``orderlens.plans``     - the ready-made reports and jobs, each a function of (spark, tables_dir);
* ``orderlens.streaming`` - Structured Streaming forms of the incremental jobs.
"""

from orderlens.session import build_session

__all__ = ["build_session"]
