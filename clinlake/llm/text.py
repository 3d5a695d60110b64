"""Column expressions and storage helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def durable(frame: DataFrame) -> DataFrame:
    """Materialise a frame in the checkpoint folder that all executors share.

    The folder is the one the cluster sets as spark.checkpoint.dir; without
    that setting, a folder beside the SQL warehouse is used.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        warehouse = frame.sparkSession.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(warehouse.rstrip("/") + "-checkpoints")
    return frame.checkpoint()


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Elements that are combined one by one before their results are. Keeps long arrays from being copied for each element.
CHUNK = 200


def _combined_before(values: Column, combine, start: Column) -> Column:
    """(combined: all values, before: for each value, all earlier ones)."""
    nothing = F.struct(start.alias("combined"), F.array().cast("array<bigint>").alias("before"))
    add = lambda state, x: F.struct(combine(state["combined"], x).alias("combined"), F.concat(state["before"], F.array(state["combined"])).alias("before"))
    return F.aggregate(values, nothing, add)


def running(values: Column, combine, start: int = 0) -> Column:
    """For each whole number of an array, all earlier ones combined, such as their sum; ``start`` for the first."""
    zero = F.lit(start).cast("bigint")
    offset = lambda parts: _combined_before(F.transform(parts, lambda part: part["combined"]), combine, zero)["before"]
    shifted = lambda part, before: F.transform(part["before"], lambda x: combine(before, x))

    def scanned(every: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / CHUNK).cast("int"))
        chunks = F.transform(places, lambda k: _combined_before(F.slice(every, k * CHUNK + 1, F.lit(CHUNK)), combine, zero))
        joined = let(chunks, lambda parts: F.flatten(F.zip_with(parts, offset(parts), shifted)))
        return F.when(F.size(every) > 0, joined).otherwise(F.array().cast("array<bigint>"))

    return let(values, scanned)


def code_points(text: Column) -> Column:
    """A text as four bytes for each code point, so that any part of it is found at once."""
    return F.encode(text, "UTF-32")


def part_of(points: Column, start: Column, end: Column) -> Column:
    """Text between two places of :func:`code_points`."""
    return F.decode(F.substring(points, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")), "UTF-32")
