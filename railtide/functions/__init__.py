"""Spark SQL expression builders shared by all jobs. All expressions are evaluated in the JVM.

Each function takes and returns SQL strings, usually starting from a column name, for use in ``selectExpr``,
``where`` or ``railtide.relational.with_columns``. A SQL string needs one Py4J call, whereas each ``Column``
operation needs about a dozen, which would be significant overhead for a job that runs every two minutes.
User-supplied strings are always escaped with ``quoted`` before being interpolated into an expression.
"""

Sql = str
