"""Column-level expression builders.

Each function takes and returns Spark SQL expression strings, for use in `selectExpr`, `where` or
`expr`. A whole expression then reaches the JVM in one call instead of one call per node, which
matters for streaming jobs that rebuild their plan for every micro-batch. Arguments must be column
names or expressions written by the programmer, never values from the data.
"""
