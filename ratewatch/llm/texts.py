"""Apply a Python function to the texts of a table, in bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.session import new_run_dir

TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary()}
ROWS = 512


def map_texts(documents: DataFrame, compute: Callable[[list[str]], dict[str, Sequence[Any]]],
              columns: dict[str, str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row the columns ``keep`` and those that ``compute`` gives for its texts.

    ``columns`` names the computed columns and their types. A null text is
    passed as an empty one. When ``compute`` returns more or fewer rows than
    it got, it also returns ``row``: for each output row, its text's index.
    """
    kept = documents.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, "text"])))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                made = compute([text or "" for text in part.column("text").to_pylist()])
                own = part.select(list(keep))
                if "row" in made:
                    own = own.take(pa.array(made["row"], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(made[name], TYPES[kind]) for name, kind in columns.items())],
                    names=[*keep, *columns])

    return kept.mapInArrow(run, schema + "".join(f", `{name}` {kind}" for name, kind in columns.items()))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names.

    The folder must exist under the same path on every machine.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared folder and read back.

    What follows starts from files that every executor reaches, so neither a
    second use nor a lost executor computes the table again.
    """
    path = new_run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
