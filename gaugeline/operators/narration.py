"""Call a language model from Spark executors.

A model is any picklable function that maps a prompt to a response. None is bundled with this library: set one as
``package.module:function`` in the Spark session config, or pass it to the job.
"""

from __future__ import annotations

import pkgutil
import time
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from gaugeline.session import checkpointed

MODEL_SETTING = "spark.gaugeline.languageModel"


@dataclass(frozen=True)
class LanguageModel:
    """A prompt completion function and its retry policy (maximum attempts and linear backoff)."""

    complete: Callable[[str], str]
    attempts: int = 3
    pause_seconds: float = 5.0

    @classmethod
    def configured(cls, spark: SparkSession) -> LanguageModel | None:
        import_path = spark.conf.get(MODEL_SETTING, None)
        return cls(pkgutil.resolve_name(import_path)) if import_path else None

    def ask(self, df: DataFrame, prompt: Column) -> DataFrame:
        """Call the model for each row and add its ``answer``, or the ``error`` from the last attempt.

        Calls cost money and are nondeterministic, so results are checkpointed immediately to avoid recomputation.
        """
        complete = self.complete
        max_attempts = self.attempts
        backoff_seconds = self.pause_seconds

        def complete_with_retries(text: str) -> tuple[str | None, str | None]:
            last_error = None
            for attempt in range(max_attempts):
                time.sleep(attempt * backoff_seconds)
                try:
                    return complete(text).strip(), None
                except Exception as error:
                    last_error = f"{type(error).__name__}: {error}"
            return None, last_error

        @pandas_udf("answer string, error string")
        def completion_udf(prompts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                [complete_with_retries(text) for text in prompts],
                columns=["answer", "error"],
            )

        # Model calls are latency-bound, so repartition across all cores even when the input is small.
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
        responses_df = repartitioned_df.withColumn(
            "_reply", completion_udf.asNondeterministic()(prompt)
        )
        return checkpointed(responses_df.select(*df.columns, "_reply.*"))
