"""Settings for reading JSON text as variants."""

from pyspark.sql import DataFrame

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def allow_repeated_keys(df: DataFrame) -> None:
    """Let a JSON object repeat a key; the last value counts.

    Without it, Spark takes such an object for text that is not JSON.
    ``build_session`` sets this from the start. It is set here too, as jobs may
    run in other sessions, and a stream's batches in copies of them.
    """
    if df.sparkSession.conf.get(REPEATED_KEYS) != "true":
        df.sparkSession.conf.set(REPEATED_KEYS, "true")
