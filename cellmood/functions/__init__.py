"""Row-level expression builders. Each takes and returns Spark SQL expression strings.

The tables have hundreds of columns. A SQL string needs one JVM call per column, whereas the
Column API needs a dozen per operation. Wrap a result in ``F.expr`` to get a Column.
"""
