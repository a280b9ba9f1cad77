"""Calls a hosted LLM from the executors to generate narratives. A failed call never fails the job."""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

URL_SETTING = "spark.tillbook.model.url"
NAME_SETTING = "spark.tillbook.model.name"

# The API key is read from the executors' environment, so it never appears in a query plan or event log.
KEY_VARIABLE = "TILLBOOK_MODEL_KEY"

# A model takes the instruction and the prompt, and returns the text and the billed token count, or raises.
Model = Callable[[str, str], tuple[str | None, int | None]]

_ANSWER_ARROW_SCHEMA = pa.schema(
    [
        ("status", pa.string()),
        ("narrative", pa.string()),
        ("tokens", pa.int32()),
        ("message", pa.string()),
    ]
)
ANSWER_SCHEMA = from_arrow_schema(_ANSWER_ARROW_SCHEMA)

# Pickle this module by value so the library does not need to be installed on the Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ChatModel:
    """Client for a chat-completions HTTP endpoint. Temperature defaults to 0 to keep factual output reproducible."""

    url: str
    name: str | None
    temperature: float = 0.0
    max_tokens: int = 1500
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 1.0

    @classmethod
    def from_settings(cls, spark: SparkSession) -> ChatModel | None:
        """Create a client from the Spark session config, or return None if no endpoint is configured."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url, spark.conf.get(NAME_SETTING, None)) if url else None

    def __call__(self, instruction: str, prompt: str) -> tuple[str | None, int | None]:
        messages = [
            {"role": "system", "content": instruction},
            {"role": "user", "content": prompt},
        ]
        response = self._post(
            {
                "model": self.name,
                "messages": messages,
                "temperature": self.temperature,
                "max_tokens": self.max_tokens,
            }
        )
        return response["choices"][0]["message"]["content"], (
            response.get("usage") or {}
        ).get("total_tokens")

    def _post(self, body: dict) -> dict:
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(KEY_VARIABLE):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> dict:
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def _is_retryable(error: OSError) -> bool:
    """Return True for network errors, rate limits (429) and server errors (5xx), but not other HTTP errors."""
    return not isinstance(error, HTTPError) or error.code == 429 or error.code >= 500


def _with_circuit_breaker(model: Model, patience: int) -> Model:
    """Wrap the model to fail fast after `patience` consecutive network errors. An HTTP error resets the count."""
    network_errors = []

    def call_model(instruction: str, prompt: str) -> tuple[str | None, int | None]:
        if len(network_errors) >= patience:
            raise ConnectionError(
                f"not asked, because {patience} calls in a row had no response"
            )
        try:
            response = model(instruction, prompt)
        except HTTPError:
            network_errors.clear()
            raise
        except OSError as error:
            network_errors.append(error)
            raise
        network_errors.clear()
        return response

    return call_model


def ask_model(
    prompts: DataFrame,
    model: Model,
    tasks: int,
    calls_per_task: int = 8,
    patience: int = 16,
) -> DataFrame:
    """Replace each row's `instruction` and `prompt` with the generated text and token count, or an error message.

    Concurrency is limited to `tasks` x `calls_per_task` calls, regardless of cluster size. Calls are billed
    and non-deterministic, so materialise the result before reusing it.

    After `patience` consecutive timeouts or connection failures, a task's circuit breaker opens and its
    remaining rows are immediately recorded as errors. Each task has its own circuit breaker.
    """
    key_schema = prompts.drop("instruction", "prompt").schema

    def generate_answer(call_model: Model, instruction: str, prompt: str) -> dict:
        try:
            text, tokens = call_model(instruction, prompt)
            result = {
                "narrative": pa.scalar(text or None, pa.string()),
                "tokens": pa.scalar(tokens, pa.int32()),
            }
            outcome = (
                {"status": "success"}
                if text
                else {"status": "error", "message": "the model returned no text"}
            )
        except Exception as error:
            result, outcome = {}, {
                "status": "error",
                "message": f"{type(error).__name__}: {error}",
            }
        return result | outcome

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        process_row = partial(generate_answer, _with_circuit_breaker(model, patience))
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                answers = list(
                    pool.map(
                        process_row,
                        batch["instruction"].to_pylist(),
                        batch["prompt"].to_pylist(),
                    )
                )
                columns = (
                    batch.select(key_schema.names).columns
                    + pa.RecordBatch.from_pylist(answers, _ANSWER_ARROW_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, names=key_schema.names + _ANSWER_ARROW_SCHEMA.names
                )

    requests = prompts.repartition(tasks, *key_schema.names)
    return requests.mapInArrow(
        process_batches, StructType(key_schema.fields + ANSWER_SCHEMA.fields)
    )
