"""Erase patients from every layer of a lake.

Only what holds their data is rewritten: bronze dates, archive partitions and
the buckets of the histories with their keys. Where nothing remains, a folder is
overwritten with an empty table, as are copies that a bucket no longer uses.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from clinlake.functions.json import is_valid_json
from clinlake.operators.flatten import flatten
from clinlake.plans.gold import run_gold
from clinlake.plans.lake import BRONZE_PARTITIONS, Lake
from clinlake.plans.silver import newest_extraction_date, note_landings, replay_keys
from clinlake.sources.archive import PARTITIONS as ARCHIVE_PARTITIONS
from clinlake.sources.tables import clear_folders, path_exists, stored_files
from clinlake.specs import SPECS, ResourceSpec

#: Folders in which ingestion keeps copies of what it fetched and landed.
STAGED = ("landings", "fetched")


def is_about(resource: Column, patient_ids: Sequence[str]) -> Column:
    """Whether a resource, as JSON text, is one of the patients or refers to one as its subject."""
    field = lambda path: F.get_json_object(resource, path)
    itself = (field("$.resourceType") == "Patient") & field("$.id").isin(*patient_ids)
    reference = F.regexp_replace(field("$.subject.reference"), r"/_history/[\s\S]*\z", "")
    subject = F.regexp_extract(reference, r"^(?:[\s\S]*/)?(?i:patient)/([^/]+)\z", 1).isin(*patient_ids)
    # Without an escape, JSON text that refers to an id contains it, so most resources need no parsing.
    mentions = reduce(lambda a, b: a | b, [F.contains(resource, F.lit(text)) for text in ("\\", *patient_ids)])
    return F.when(mentions, F.coalesce(itself, F.lit(False)) | F.coalesce(subject, F.lit(False))).otherwise(F.lit(False))


def _skip(text: str, at: int, characters: str = " \t\r\n,") -> int:
    while at < len(text) and text[at] in characters:
        at += 1
    return at


def entry_spans(body: str) -> list[tuple[int, int]]:
    """Places of the entries in a Bundle's text."""
    decoder = json.JSONDecoder(strict=False)
    at, spans = _skip(body, 0, " \t\r\n{"), []
    while at < len(body) and body[at] == '"':
        name, at = decoder.raw_decode(body, at)
        at = _skip(body, at, " \t\r\n:")
        if name == "entry" and body[at] == "[":
            spans, at = [], _skip(body, at + 1)
            while body[at] != "]":
                end = decoder.raw_decode(body, at)[1]
                spans.append((at, end))
                at = _skip(body, end)
            at += 1
        else:
            at = decoder.raw_decode(body, at)[1]
        at = _skip(body, at)
    return spans


def without_entries(body: str, dropped: Sequence[int]) -> str:
    """The text without some of its entries; all else stays as it was."""
    spans = entry_spans(body)
    kept = [body[start:end] for k, (start, end) in enumerate(spans) if k not in set(dropped)]
    return body[: spans[0][0]] + ",".join(kept) + body[spans[-1][1] :]


@F.pandas_udf(StringType())
def _cut(bodies: pd.Series, dropped: pd.Series) -> pd.Series:
    return pd.Series([without_entries(body, found) for body, found in zip(bodies, dropped, strict=True)])


def _rewrite(path: str, rows: DataFrame, kept: DataFrame, partitions: Sequence[str], counts: DataFrame) -> tuple[int, int]:
    """Put ``kept`` in place of ``rows`` in the partitions that lose something.

    ``counts`` has, for each partition, what it holds and loses in the report's
    unit, whether it changes and how many rows it keeps. Returns both sums.
    """
    place = F.concat_ws("|", *partitions)  # of partition columns alone, so a filter on it skips folders
    found = counts.groupBy(place.alias("place")).agg(*[F.sum(c).alias(c) for c in ("held", "lost", "changed", "stay")]).collect()
    changed = [r.place for r in found if r.changed and r.stay]
    emptied = [r.place for r in found if r.changed and not r.stay]
    if changed:
        writer = kept.where(place.isin(changed)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(path)
    if emptied:
        clear_folders(rows.where(place.isin(emptied)).select("_metadata.file_path"), rows.drop(*partitions).schema)
    return sum(r.held for r in found), sum(r.lost for r in found)


def erase_from_bronze(lake: Lake, table: str, patient_ids: Sequence[str]) -> tuple[int, int]:
    rows = lake.read_bronze(table)
    about = is_about(F.col("resource_json"), patient_ids)
    lost = about.cast("int")
    counts = rows.select(*BRONZE_PARTITIONS, F.lit(1).alias("held"), lost.alias("lost"), lost.alias("changed"), (1 - lost).alias("stay"))
    return _rewrite(lake.path(table), rows, rows.where(~about), BRONZE_PARTITIONS, counts)


def erase_from_archive(spark: SparkSession, root: str, partitions: Sequence[str], patient_ids: Sequence[str]) -> tuple[int, int]:
    """Cut entries out of archived pages. A body that isn't valid JSON and contains an id goes whole."""
    if not path_exists(spark, root):
        return 0, 0
    pages, body = spark.read.parquet(root), F.col("body")
    mentions = reduce(lambda a, b: a | b, [F.contains(body, F.lit(i)) for i in patient_ids], F.lit(False))
    entries = F.coalesce(F.from_json(body, "entry array<string>")["entry"], F.array().cast("array<string>"))
    numbered = F.transform(entries, lambda entry, k: F.when(is_about(F.get_json_object(entry, "$.resource"), patient_ids), k))
    valid = is_valid_json(body)
    marked = pages.withColumns({
        "dropped": F.when(valid & mentions, F.filter(numbered, lambda k: k.isNotNull())).otherwise(F.array().cast("array<int>")),
        "gone": ~valid & mentions,
    })
    lost = F.size("dropped")
    changed = ((lost > 0) | F.col("gone")).cast("int")
    held = F.when(valid, F.size(entries)).otherwise(0)
    counts = marked.select(*partitions, held.alias("held"), lost.alias("lost"), changed.alias("changed"), (~F.col("gone")).cast("int").alias("stay"))
    # The function runs for every row it is given, so whole pages pass beside it.
    cut = marked.where(lost > 0).withColumn("body", _cut("body", "dropped"))
    kept = marked.where((lost == 0) & ~F.col("gone")).unionByName(cut).withColumn("body_chars", F.length("body").cast("bigint"))
    return _rewrite(root, pages, kept.select(*pages.columns), partitions, counts)


def erase_type(lake: Lake, spec: ResourceSpec, patient_ids: Sequence[str]) -> tuple[int, int]:
    """Erase patients from the history and the bronze table of one resource type; returns rows before and erased."""
    bronze, about = lake.read_bronze(spec.bronze_table), is_about(F.col("resource_json"), patient_ids)
    has_history = lake.history_table(spec).exists()
    if has_history:
        keys = flatten(bronze.where(about), spec, [spec.key]).distinct()
        replay_keys(lake, spec, bronze.where(~about), keys)
        # The table as it is now: its folders were replaced.
        lake.history_table(spec).clear_superseded()
    held, lost = erase_from_bronze(lake, spec.bronze_table, patient_ids)
    if has_history:
        note_landings(lake, spec)
    return held, lost


def erase_patients(lake: Lake, patient_ids: Sequence[str]) -> DataFrame:
    """Erase patients and all resources about them from archive, bronze, silver and gold.

    Returns rows before, erased and kept of each bronze table, and the same for
    the entries of the raw archive. An unknown id erases nothing, as does a
    second run. A run that was stopped can be repeated: the histories of keys that lose rows are
    replayed before their rows go.
    """
    spark = lake.spark
    # The types are independent and are erased side by side.
    with ThreadPoolExecutor(max_workers=len(SPECS)) as pool:
        erased = list(pool.map(lambda spec: erase_type(lake, spec, patient_ids), SPECS.values()))
    report = [(spec.bronze_table, held, lost, held - lost) for spec, (held, lost) in zip(SPECS.values(), erased, strict=True)]
    archives = {lake.archive_root: ARCHIVE_PARTITIONS, lake.stream_archive_root: (*ARCHIVE_PARTITIONS, "batch_id")}
    found = [erase_from_archive(spark, root, partitions, patient_ids) for root, partitions in archives.items()]
    held, lost = map(sum, zip(*found, strict=True))
    report.append(("raw_archive", held, lost, held - lost))
    for folder in filter(lake.exists, STAGED):
        clear_folders(stored_files(spark, lake.path(folder)), StructType().add("resource_id", "string"))
    run_gold(lake, F.lit(newest_extraction_date(lake.read_bronze("bronze_patient"))).cast("date"))
    return spark.createDataFrame(report, "table_name string, rows_before long, erased_rows long, kept_rows long")
