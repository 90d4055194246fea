"""panelspark: panel analytics and difference-in-differences on Spark.

The library turns survey and administrative tables into treated cohorts,
unit-by-year outcome panels and baseline covariate tables, describes them,
and fits pooled and fixed-effects difference-in-differences models with
unit-clustered inference.  All heavy work is expressed as Spark DataFrame
operations; only per-segment k x k matrices are handled in Python, inside
grouped pandas functions on executors.

Subpackages
-----------
sources    declared schemas, table scans, CSV/Parquet/workbook I/O
functions  column-level helpers (rounding, decoding, labels, tail probabilities)
operators  reusable DataFrame operators (filters, aggregates, joins, estimators)
plans      end-to-end jobs over the study's tables, one function per job
streaming  incremental maintenance of the current scores and the panel
"""

__version__ = "0.1.0"
