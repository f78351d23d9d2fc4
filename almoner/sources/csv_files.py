"""Load CSV exports: columns by header, quoted text over several lines, one large file by many tasks.

A line break ends a record only outside quotes, which a task that starts in the middle of
a file can't know from its own lines. So the quotes of each split are counted first: an
odd number before a split means that it begins inside quoted text. Every task then puts
the records of its splits together, and the pieces of those that cross from one split
into the next, one or two for each split, are joined at the end.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.schema import SPECS, TableSpec

_MALFORMED = "_malformed"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, split, value``: the lines of each split in order."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def _quotes(value: Column) -> Column:
    return F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))


def read_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """``record``: the text of every record under ``path``, a file or a folder of files.

    Every file must begin with the line ``header``, which isn't a record; blank lines
    outside quotes aren't either.
    """
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, quoted, open_, parts, out = None, False, False, [], []

        def unfinished() -> None:
            # The rest of an earlier split's record, or one whose end is in a later split.
            if parts:
                out.append((*place, not open_, "\n".join(parts)))

        for batch in batches:
            for file, split, inside, value in zip(*(batch[c].to_pylist() for c in ("file", "split", "inside", "value"))):
                if (file, split) != place:
                    unfinished()
                    place, quoted, open_, parts = (file, split), inside, inside, []
                    if split == 0:
                        if value.rstrip("\r") != header:
                            raise ValueError(f"{file} begins with another header")
                        continue
                parts.append(value)
                quoted ^= value.count('"') % 2 == 1
                if not quoted:
                    text = "\n".join(parts)
                    if open_:
                        out.append((*place, False, text))
                    elif text.strip("\r"):
                        out.append((*place, None, text))
                    open_, parts = False, []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["file", "split", "begins", "record"])
                out.clear()
        unfinished()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["file", "split", "begins", "record"])

    types = [pa.string(), pa.int64(), pa.bool_(), pa.string()]
    lines = _lines(spark, path)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split of the files.
    splits = (lines.groupBy("file", "split").agg(F.sum(_quotes(F.col("value"))).alias("n"))
              .select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1).alias("inside")))
    found = lines.join(F.broadcast(splits), ["file", "split"]).mapInArrow(records, "file string, split bigint, begins boolean, record string")
    # The pieces of a record: its beginning, and what follows up to the next beginning.
    order = Window.partitionBy("file").orderBy("split", "begins")
    pieces = found.filter("begins IS NOT NULL").withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
    crossing = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("split", "begins", "record"))).alias("pieces"))
    return found.filter("begins IS NULL").select("record").unionByName(crossing.select(F.array_join("pieces.record", "\n").alias("record")))


def _typed(spec: TableSpec, name: str, type_name: str) -> tuple[Column, Column]:
    """A field's value, and whether its text is one of the column's type."""
    text = F.nullif(F.col(f"_fields.`{name}`"), F.lit(""))
    return (text, F.lit(True)) if type_name == "string" else (text.try_cast(type_name), text.isNull() | text.try_cast(type_name).isNotNull())


def load_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Every record of a CSV export of ``table``: its typed columns, ``error_code``, and the
    text of the rejected ones as ``record``.

    Columns are assigned by the header, in any order; further ones are ignored. Text is kept as
    it is, outer spaces and line breaks included; empty text is NULL. The first that
    holds is the ``error_code``: FIELD_COUNT if the record has fewer or more fields than the
    header, TYPE if a text isn't a value of its column's type, LENGTH if it exceeds the
    column's limit in UTF-8 bytes, NOT_NULL if a key or required column is NULL.
    """
    spec = SPECS[table]
    first = _lines(spark, path).filter("split = 0").select("value").first()
    if first is None:
        return spark.createDataFrame([], spec.struct()).withColumns({"error_code": F.lit(None).cast("string"), "record": F.lit(None).cast("string")})
    header = first["value"].rstrip("\r")
    names = next(csv.reader([header.removeprefix("﻿")]))
    missing = set(spec.column_names) - set(names)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    schema = ", ".join(f"`{name}` string" for name in [*names, _MALFORMED])
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "columnNameOfCorruptRecord": _MALFORMED}
    fields = read_records(spark, path, header).select("record", F.from_csv(F.rtrim("record", F.lit("\r")), schema, options).alias("_fields"))
    values = {name: _typed(spec, name, kind) for name, kind in spec.columns}
    typed = fields.select(*[value.alias(name) for name, (value, _) in values.items()], "record",
                          F.col(f"_fields.{_MALFORMED}").isNotNull().alias("_count"), F.array(*[~ok for _, ok in values.values()]).alias("_types"))
    too_long = [F.octet_length(name) > limit for name, limit in spec.byte_limits.items()]
    code = (F.when(F.col("_count"), "FIELD_COUNT").when(F.array_contains("_types", True), "TYPE")
            .when(F.exists(F.array(*too_long), lambda x: F.coalesce(x, F.lit(False))), "LENGTH")
            .when(F.greatest(*[F.col(c).isNull() for c in (spec.key, *spec.required)]), "NOT_NULL"))
    return typed.withColumn("error_code", code).select(*spec.column_names, "error_code", F.when(F.col("error_code").isNotNull(), F.col("record")).alias("record"))
