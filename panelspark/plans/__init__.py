"""End-to-end jobs over the study's tables.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding
the source tables, and returns a DataFrame.  Jobs that store results write
them under the session's shared folder (see :mod:`panelspark.session`).
The building blocks they use take DataFrames and parameters, so other
pipelines can reuse them with other inputs.
"""
