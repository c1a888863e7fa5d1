"""Row-level expressions over text, arrays and annotations. None of them triggers a shuffle.

Logic inside array lambdas is written as Spark SQL strings (``Sql``) and passed to ``F.expr`` in a single call.
Building the same expression trees from ``Column`` objects takes thousands of JVM calls, adding seconds to each plan.
"""
