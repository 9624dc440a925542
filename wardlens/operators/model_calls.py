"""Call a user-supplied language model from Spark executors.

A model is any picklable callable that takes a :class:`Request` and returns the reply text. It is
unpickled once per task, so a lazily initialized client is reused for all calls in that task.
"""

from __future__ import annotations

import math
import sys
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wardlens.session import new_run_dir, stage_table

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Prompt:
    """Model instructions and sampling parameters for one task type."""

    instructions: str
    max_tokens: int
    temperature: float


@dataclass(frozen=True)
class Request:
    """A single model request: the task name, its prompt and the named text inputs."""

    task: str
    prompt: Prompt
    inputs: Mapping[str, str | None]

    @property
    def message(self) -> str:
        """The inputs formatted as one labelled message, to send after the instructions."""
        return "\n\n".join(
            f"{name}:\n{value or ''}" for name, value in self.inputs.items()
        )


Model = Callable[[Request], str]


@dataclass(frozen=True)
class CallLimits:
    """Rate limit, concurrency and batch size settings for model calls.

    ``calls_per_second`` applies to the whole job and is split evenly across ``workers`` tasks (by
    default one per core). Remote calls are I/O-bound, so each task can make ``calls_in_flight``
    concurrent calls if the model is thread-safe. Replies are checkpointed roughly every
    ``seconds_per_batch``, based on the expected ``seconds_per_call``, which limits the work lost
    in a crash. ``calls_per_batch`` overrides the computed batch size.
    """

    calls_per_second: float | None = None
    workers: int | None = None
    calls_in_flight: int = 1
    calls_per_batch: int | None = None
    seconds_per_call: float = 4.0
    seconds_per_batch: float = 300.0

    def batch_size(self, cores: int) -> int:
        """Return the number of calls to make between checkpoints."""
        rate = (self.workers or cores) * self.calls_in_flight / self.seconds_per_call
        rate = min(rate, self.calls_per_second or rate)
        return self.calls_per_batch or math.ceil(rate * self.seconds_per_batch)


def resolve_model_name(model: Model, name: str | None = None) -> str:
    """Return the name to store replies under: ``name`` if given, or the model's qualified name."""
    if name:
        return name
    if "<" in (qualname := getattr(model, "__qualname__", "<unnamed>")):
        raise ValueError(
            "give the model a name, so that its replies are kept apart from others'"
        )
    return f"{model.__module__}.{qualname}"


def call_model(
    requests: DataFrame, model: Model, prompts: Mapping[str, Prompt], limits: CallLimits
) -> DataFrame:
    """Call the model with each row's ``task`` and ``inputs`` struct.

    The ``inputs`` column is replaced by ``reply_text`` and ``error_text``; exceptions are captured
    per row. Every action on the result repeats the calls, so write it to storage before using it.
    """
    workers = limits.workers or requests.sparkSession.sparkContext.defaultParallelism
    min_interval = workers / limits.calls_per_second if limits.calls_per_second else 0.0

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        safe_call = partial(_try_call, _rate_limit(model, min_interval))
        with ThreadPoolExecutor(limits.calls_in_flight) as pool:
            map_fn = pool.map if limits.calls_in_flight > 1 else map
            for batch in batches:
                results = list(map_fn(safe_call, _iter_requests(batch, prompts)))
                yield (
                    batch.drop_columns("inputs")
                    .append_column(
                        "reply_text", pa.array([r for r, _ in results], pa.string())
                    )
                    .append_column(
                        "error_text", pa.array([e for _, e in results], pa.string())
                    )
                )

    schema = StructType(list(requests.drop("inputs").schema))
    schema.add("reply_text", "string").add("error_text", "string")
    return requests.repartition(workers, _request_hash(requests)).mapInArrow(
        process_partition, schema
    )


def call_in_batches(
    requests: DataFrame, model: Model, prompts: Mapping[str, Prompt], limits: CallLimits
) -> Iterator[DataFrame]:
    """Yield :func:`call_model` results in batches. Write each batch before requesting the next.

    The requests are staged first, so writing replies does not change the set of pending requests.
    """
    spark = requests.sparkSession
    pending = stage_table(requests)
    num_batches = math.ceil(
        pending.count() / limits.batch_size(spark.sparkContext.defaultParallelism)
    )
    if num_batches == 1:
        yield call_model(pending, model, prompts, limits)
    elif num_batches > 1:
        staging_dir = new_run_dir(spark)
        batched = pending.withColumn(
            "batch", pmod(_request_hash(pending), lit(num_batches))
        )
        batched.hint("rebalance", "batch").write.partitionBy("batch").parquet(
            staging_dir
        )
        staged = spark.read.schema(batched.schema).parquet(staging_dir)
        for batch_id in range(num_batches):
            batch_df = staged.where(col("batch") == batch_id).drop("batch")
            yield call_model(batch_df, model, prompts, limits)


def _request_hash(requests: DataFrame) -> Column:
    return xxhash64(*requests.drop("inputs").columns)


def _iter_requests(
    batch: pa.RecordBatch, prompts: Mapping[str, Prompt]
) -> Iterator[Request]:
    inputs = batch["inputs"]
    field_names = [field.name for field in inputs.type]
    columns = (column.to_pylist() for column in (batch["task"], *inputs.flatten()))
    for task, *values in zip(*columns, strict=True):
        yield Request(task, prompts[task], dict(zip(field_names, values, strict=True)))


def _rate_limit(model: Model, min_interval: float) -> Model:
    """Wrap the model so that calls start at least ``min_interval`` seconds apart.

    The first call is also delayed until one interval has elapsed.
    """
    if not min_interval:
        return model
    next_start, lock = time.monotonic() + min_interval, threading.Lock()

    def call_with_rate_limit(request: Request) -> str:
        nonlocal next_start
        with lock:
            time.sleep(max(0.0, next_start - time.monotonic()))
            next_start = time.monotonic() + min_interval
        return model(request)

    return call_with_rate_limit


def _try_call(model: Model, request: Request) -> tuple[str | None, str | None]:
    try:
        reply = model(request)
        if not isinstance(reply, str):
            raise TypeError(
                f"the model returned {type(reply).__name__} instead of text"
            )
    except Exception as error:
        return None, _sanitize_utf8(str(error) or type(error).__name__)
    return _sanitize_utf8(reply), None


def _sanitize_utf8(text: str) -> str:
    """Replace unpaired surrogates, which can occur in truncated replies and which Arrow rejects."""
    return text.encode(errors="replace").decode()
