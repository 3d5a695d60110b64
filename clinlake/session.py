"""Session settings the jobs rely on, and where they keep their tables."""

from __future__ import annotations

import hashlib
from secrets import token_hex

from pyspark.sql import SparkSession

from clinlake.sources.tables import completed_at

# Spark setting that names the root folder of the lake (silver, gold, archive,
# staging and stream checkpoints). When it is unset the shared checkpoint
# folder of the cluster is used, then the SQL warehouse.
LAKE_ROOT_CONF = "spark.clinlake.lakeRoot"
# Spark setting with the secret behind the pseudonyms of research extracts.
SECRET_CONF = "spark.clinlake.pseudonymSecret"


def use_utc(spark: SparkSession) -> None:
    """All dates are derived from instants in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def lake_base(spark: SparkSession) -> str:
    """Shared folder under which this session's lakes live."""
    base = _conf(spark, LAKE_ROOT_CONF)
    if base is None:
        checkpoint = _conf(spark, "spark.checkpoint.dir")
        if checkpoint is not None:
            base = checkpoint.rstrip("/") + "/clinlake"
    if base is None:
        base = (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")
        base += "/clinlake"
    return base


def lake_for_source(spark: SparkSession, source_dir: str, scope: str) -> str:
    """Lake folder for one input folder and scope. Every application that
    names the input folder alike finds the same one and continues its tables."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{lake_base(spark)}/{digest}/{scope}"


def pseudonym_secret(spark: SparkSession, folder: str) -> str:
    """The secret behind pseudonyms: the session's own, else one that is drawn once and kept in ``folder``."""
    secret = _conf(spark, SECRET_CONF)
    if secret is None:
        if completed_at(spark, folder) is None:
            spark.createDataFrame([(token_hex(32),)], "secret string").coalesce(1).write.mode("overwrite").text(folder)
        secret = spark.read.text(folder).first()[0]
    return secret
