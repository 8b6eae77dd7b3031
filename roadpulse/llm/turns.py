"""Conversation turns in order, for conversations of any length."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored


def ordered_turns(turns: DataFrame, columns: list[Column]) -> DataFrame:
    """Sort ``conv_id``, ``turn``, ``role`` and ``text`` over all tasks and store ``columns``.

    NULL turns come first; equal ones follow each other by role, then by text.
    ``seq`` rises in that order.  ``part`` numbers the tasks: a long
    conversation spans several that follow each other, and only one of those in
    a part began in an earlier one.
    """
    return stored(turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
                  .select("conv_id", F.spark_partition_id().alias("part"),
                          F.monotonically_increasing_id().alias("seq"), *columns), "turns")


def sha256_of_runs(rows: DataFrame, key: str, separator: str) -> DataFrame:
    """The SHA-256 (``sha256``, hex) of each key's joined ``text``.

    The rows of a key must follow each other in one task.  They are hashed as
    they pass, so a long run needs no more memory than a short one.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            keys, found = [], []
            for own, text in zip(batch[key].to_pylist(), batch["text"].to_pylist()):
                if state is None or own != last:
                    if state is not None:
                        keys.append(last)
                        found.append(state.hexdigest())
                    last, state = own, sha256()
                else:
                    state.update(between)
                state.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(key).type), pa.array(found, pa.string())],
                                             [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch.schema.field(key).type),
                                              pa.array([state.hexdigest()])], [key, "sha256"])

    return rows.select(key, "text").mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
