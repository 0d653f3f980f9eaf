"""Current posts: the latest version of every post, without tombstones or copies.

The raw feed holds one row per delivered version; re-deliveries are identical
rows.  The latest version of a post is found with one hash aggregate on
``post_id`` (``max_by`` over the version), which combines copies and older
versions map-side before the shuffle, so a post or author with many rows never
piles up in one task.  Arrival order plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = ["post_id", "version", "author_id", "created_at", "edited_at", "lang", "source_app", "body"]

REQUIRED = ("post_id", "version", "created_at")


def is_well_formed(required=REQUIRED):
    cond = None
    for c in required:
        c_ok = F.col(c).isNotNull()
        cond = c_ok if cond is None else cond & c_ok
    return cond


def quarantine(posts: DataFrame) -> DataFrame:
    """Rows that cannot be placed: a null post_id, version or created_at."""
    return posts.where(~is_well_formed())


def latest_versions(posts: DataFrame, columns: list[str] | None = None, within: list[str] | None = None) -> DataFrame:
    """One row per post_id: its highest-version row, tombstones included.

    With ``within`` there is one row per post_id and value of those columns.

    ``columns`` limits the carried columns (``version`` and ``is_deleted``
    are always kept), so the scan reads only what the caller needs.
    """
    wanted = columns if columns is not None else posts.columns
    keys = ["post_id", *(within or [])]
    rest = [c for c in dict.fromkeys([*wanted, "version", "is_deleted"]) if c not in keys and c in posts.columns]
    return (
        posts.where(is_well_formed())
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col("version")).alias("latest"))
        .select(*keys, *[F.col(f"latest.{c}").alias(c) for c in rest])
    )


def current_posts(posts: DataFrame, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """The current-posts table (or just ``columns`` of it): latest version of each live post."""
    cols = list(dict.fromkeys(["post_id", *columns]))
    return latest_versions(posts, cols).where(~F.col("is_deleted")).select(*cols)


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``stored`` by post_id, keeping the higher version.

    Both sides carry ``is_deleted``; a tombstone stays in the stored table as a
    marker so that a lower version arriving later cannot bring the post back.
    Equal versions are copies, so either row may win.
    """
    return latest_versions(stored.unionByName(batch.select(*stored.columns)))
