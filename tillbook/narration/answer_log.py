"""Caches LLM answers in a persistent log to avoid paying for a usable answer twice."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.narration.hosted_model import ANSWER_SCHEMA, URL_SETTING, Model, ask_model
from tillbook.narration.replies import is_usable
from tillbook.operators.joins import union_tables
from tillbook.sources import folders
from tillbook.sources.versioned import BatchLog

PROMPTS_PER_TASK = 512


def get_or_generate_answers(
    prompts: DataFrame,
    model: Model | None,
    log_dir: str,
    tasks: int = 4,
    prompts_per_task: int = PROMPTS_PER_TASK,
) -> DataFrame:
    """Return the answer to each row's `instruction` and `prompt`. The other columns must form a unique key.

    The model is called only when the log has no usable answer to the identical prompt. New answers are written
    in chunks, so an interrupted run loses at most `tasks` x `prompts_per_task` of them, and an executor failure
    loses only its own task's. If `model` is None, cache misses are returned as errors and nothing is logged.
    """
    spark = prompts.sparkSession
    prompts = folders.spooled(
        prompts.withColumn("prompt_hash", F.xxhash64("instruction", "prompt"))
    )
    cache_keys = prompts.drop("instruction", "prompt")
    log = BatchLog(
        spark, log_dir, StructType(cache_keys.schema.fields + ANSWER_SCHEMA.fields)
    )

    def read_cached_answers() -> DataFrame:
        return (
            log.latest(cache_keys.columns)
            .join(cache_keys, cache_keys.columns, "left_semi")
            .drop("prompt_hash")
        )

    pending = prompts.join(
        log.read().filter(is_usable()), cache_keys.columns, "left_anti"
    )
    if model is None:
        failure = {
            "status": F.lit("error"),
            "message": F.lit(f"no model endpoint is configured; set {URL_SETTING}"),
        }
        errors = pending.drop("instruction", "prompt", "prompt_hash").withColumns(
            failure
        )
        return union_tables([read_cached_answers().filter(is_usable()), errors])
    if n_chunks := math.ceil(pending.count() / (tasks * prompts_per_task)):
        chunked = pending.withColumn(
            "chunk", F.pmod(F.xxhash64(*cache_keys.columns), n_chunks)
        ).repartition("chunk")
        chunked = folders.publish(
            chunked,
            f"{folders.create_scratch_folder(spark)}/prompts",
            partition_by="chunk",
        )
        for chunk, batch_id in zip(
            range(n_chunks), itertools.count(log.next_batch_id())
        ):
            log.write(
                ask_model(
                    chunked.filter(F.col("chunk") == chunk).drop("chunk"), model, tasks
                ),
                batch_id,
            )
    return read_cached_answers()
