"""Archive quality: row validation, delete notices, late folders and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosift.functions.timefmt import folder_date, parsed_time
from promosift.session import bounded_broadcast


def rules():
    """Validation rules, checked in this order; the first that fails is the reason."""
    return [
        ("delete_notice", F.col("deleted_status_id").isNotNull()),
        ("missing_id", F.col("id").isNull()),
        ("bad_id_str", ~F.col("id_str").eqNullSafe(F.col("id").cast("string"))),
        ("bad_created_at", parsed_time("created_at").isNull()),
        ("missing_user", F.col("user").isNull() | F.col("user.screen_name").isNull()),
        ("missing_text", F.col("text").isNull()),
    ]


def validation_reason():
    expr = None
    for name, failed in rules():
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def validate_posts(raw: DataFrame) -> DataFrame:
    """Every archived row with the first failed rule (``reason``) and ``valid``."""
    checked = raw.select("archive", "member", "id", validation_reason().alias("reason"))
    return checked.withColumn("valid", F.col("reason").isNull())


def drop_deleted(raw: DataFrame) -> DataFrame:
    """Remove delete notices and every post a notice names, wherever it appears.

    The deleted ids form a table that grows with the archive, so it is
    broadcast only when its size is proven small; otherwise the anti join
    shuffles both sides on the id.  Rows with a null id are kept.
    """
    deleted = (
        raw.where(F.col("deleted_status_id").isNotNull())
        .select(F.col("deleted_status_id").alias("__deleted"))
        .distinct()
    )
    deleted = bounded_broadcast(deleted)
    posts = raw.where(F.col("deleted_status_id").isNull())
    return posts.join(deleted, posts["id"] == deleted["__deleted"], "left_anti")


def late_folder_rows(raw: DataFrame) -> DataFrame:
    """Rows stored in a folder of another month than the post's own UTC month."""
    ts = parsed_time("created_at")
    folder = F.concat(F.substring("member", 1, 4), F.lit("-"), F.substring("member", 6, 2))
    rows = raw.select(
        "id", "member", folder.alias("folder_month"),
        F.date_format(ts, "yyyy-MM").alias("post_month"),
        F.datediff(folder_date("member"), F.to_date(ts)).alias("lag_days"),
    )
    return rows.where(F.col("post_month").isNotNull() & (F.col("post_month") != F.col("folder_month")))


_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def archive_inventory(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Per archive: times listed, first line, members and lines unpacked.

    Manifest lines are trimmed of spaces, tabs and line-break characters and
    blank lines are skipped.  Archives that have lines but are not listed
    appear with ``times_listed`` 0.  Both sides are aggregated before the
    join, so only one row per archive is shuffled from each.
    """
    listed = (
        manifest.select(F.regexp_replace("line", _SPACE, "").alias("archive"), "line_no")
        .where(F.col("archive") != "")
        .groupBy("archive")
        .agg(F.count(F.lit(1)).alias("times_listed"), F.min("line_no").alias("first_line"))
    )
    unpacked = raw.groupBy("archive").agg(
        F.countDistinct("member").alias("members"), F.count(F.lit(1)).alias("lines")
    )
    both = listed.join(unpacked, "archive", "full_outer")
    return both.select(
        "archive",
        F.coalesce("times_listed", F.lit(0)).cast("bigint").alias("times_listed"),
        F.col("first_line").cast("int").alias("first_line"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        (F.coalesce("lines", F.lit(0)) > 0).alias("unpacked"),
    )
