"""SparkSession configuration for extraction jobs. The library also works with any caller-provided session."""

from pyspark.sql import SparkSession

from factmill.sources.feed import PARSER_SETTINGS

_ANALYZER_MAX_ITERATIONS_KEY = "spark.sql.analyzer.maxIterations"
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column operation triples the time it takes to build an annotation plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **PARSER_SETTINGS,
}


def get_session(
    app_name: str = "factmill", local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Get or create the session configured by spark-submit, or a local-mode session if ``local_cores`` is set."""
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", local_memory)
        )
    return builder.getOrCreate()


def allow_deep_expressions(spark: SparkSession) -> None:
    """Raise the analyzer's iteration limit for long patterns and the parser, unless the session already sets it.

    The analyzer resolves about one level of nested lambdas per iteration and fails after 100 iterations by default.
    """
    if spark.conf.get(_ANALYZER_MAX_ITERATIONS_KEY, None) is None:
        spark.conf.set(_ANALYZER_MAX_ITERATIONS_KEY, 10_000)
