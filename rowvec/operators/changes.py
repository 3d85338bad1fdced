"""Change-feed operators: decode, combine with a snapshot, reduce to state.

A change event carries ``lsn`` (log position), ``op`` (``c``, ``u``, ``d``),
``commit_ts``, ``key_id`` and compact-JSON ``before``/``after`` images of the
12 holder columns. Events may arrive out of order and be delivered twice
(identical rows with one ``lsn``).

Every reduction here is a keyed aggregation (``max_by`` over the position)
rather than a window: the aggregate is combined map-side, so a key that changes
very often never lands whole in one task, and duplicate deliveries collapse
for free because they share the winning position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.operators.ordering import BLOCK, with_blocks

VALUE_COLUMNS = [c for c in schemas.HOLDER_COLUMNS if c != "_id"]


def decode_image(image: Column) -> Column:
    """Parse a JSON row image into the 12 typed holder columns (as a struct).

    Keys are matched exactly; strings are kept as given; ``created_at`` is ISO
    UTC text parsed to a microsecond timestamp; JSON null or a missing key
    gives null.
    """
    parsed = F.from_json(image, schemas.HOLDER_IMAGE)
    fields = [
        F.try_to_timestamp(parsed["created_at"]).alias("created_at") if c == "created_at"
        else parsed[c].alias(c)
        for c in schemas.HOLDER_COLUMNS
    ]
    return F.struct(*fields)


def decode_changes(changes: DataFrame) -> DataFrame:
    """One typed row per event: lsn, op, commit_ts, key_id and the 12 holder columns.

    The image is ``after`` for inserts and updates and ``before`` for deletes.
    """
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return changes.select(
        "lsn", "op", "commit_ts", "key_id", decode_image(image).alias("_row")
    ).select("lsn", "op", "commit_ts", "key_id", "_row.*")


def dedupe_events(changes: DataFrame) -> DataFrame:
    """Each logged event once: rows sharing an lsn are identical copies."""
    return changes.dropDuplicates(["lsn"])


def snapshot_then_changes(snapshot: DataFrame, changes: DataFrame,
                          snapshot_seq: int = 0) -> DataFrame:
    """Snapshot rows (``_op='r'``, ``_seq=0``) followed by later decoded changes.

    Changes at or below ``snapshot_seq`` are already in the snapshot and left
    out; repeated deliveries stay repeated.
    """
    first = snapshot.select(
        F.lit("r").alias("_op"), F.lit(0).cast("long").alias("_seq"),
        *schemas.HOLDER_COLUMNS)
    later = decode_changes(changes.where(F.col("lsn") > F.lit(snapshot_seq))).select(
        F.col("op").alias("_op"), F.col("lsn").alias("_seq"), *schemas.HOLDER_COLUMNS)
    return first.unionByName(later)


def versions(snapshot: DataFrame | None, changes: DataFrame) -> DataFrame:
    """All versions as ``(_id, _seq, _op, holder columns...)``.

    Snapshot rows sit at position 0; an event at its lsn, keyed by ``key_id``
    (deletes carry their before image).
    """
    decoded = decode_changes(changes).select(
        F.col("key_id").alias("_key"), F.col("lsn").alias("_seq"),
        F.col("op").alias("_op"), *schemas.HOLDER_COLUMNS)
    if snapshot is None:
        return decoded
    base = snapshot.select(
        F.col("_id").alias("_key"), F.lit(0).cast("long").alias("_seq"),
        F.lit("r").alias("_op"), *schemas.HOLDER_COLUMNS)
    return base.unionByName(decoded)


def latest_per_key(df: DataFrame, key: str, seq: str, keep_deletes: bool = False,
                   op: str = "_op") -> DataFrame:
    """Reduce versions to the highest ``seq`` per ``key``; then drop deletes.

    Deletes are dropped only after the reduction, so a delete hides every
    older version. ``max_by`` over a struct is a partial aggregate: each task
    keeps one candidate per key before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, seq)]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(F.col(seq).alias(seq), *[F.col(c) for c in others]), F.col(seq)).alias("_v"))
    out = latest.select(key, "_v.*")
    if not keep_deletes:
        out = out.where(F.col(op) != "d")
    return out


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Current holder state: the latest version per key wins, deletes remove the key."""
    state = latest_per_key(versions(snapshot, changes), "_key", "_seq")
    return state.select(F.col("_key").alias("_id"), *VALUE_COLUMNS)


def state_as_of(snapshot: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Holder state applying only events committed at or before ``as_of`` (UTC unless it has a zone)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return apply_changes(snapshot, changes.where(F.col("commit_ts") <= F.lit(as_of)))


def changed_keys_current(changes: DataFrame) -> DataFrame:
    """Current state of the changed keys from the log alone (no snapshot)."""
    state = latest_per_key(versions(None, changes), "_key", "_seq")
    return state.select(
        F.col("_key").alias("key_id"), F.col("_seq").alias("lsn"), F.col("_op").alias("op"),
        *VALUE_COLUMNS)


def compact_changes(changes: DataFrame) -> DataFrame:
    """One event per key (the highest lsn), delete markers kept, images untouched."""
    latest = latest_per_key(changes, "key_id", "lsn", keep_deletes=True, op="op")
    return latest.select("key_id", "lsn", "op", "commit_ts", "before", "after")


def change_activity(changes: DataFrame) -> DataFrame:
    """Per key: distinct events, counts by op, first and last commit, deleted flag.

    Copies are removed first (one shuffle on lsn), then a single partial
    aggregation per key.
    """
    events = dedupe_events(changes)
    return events.groupBy("key_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("op") == "c").alias("inserts"),
        F.count_if(F.col("op") == "u").alias("updates"),
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.min("commit_ts").alias("first_commit"),
        F.max("commit_ts").alias("last_commit"),
        (F.max_by(F.col("op"), F.col("lsn")) == "d").alias("is_deleted"),
    )


def version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every key with the log interval in which it was current.

    ``valid_to_lsn`` is the position of the key's next event of any op. The
    versions are range-partitioned on (key, position) into blocks, so a key
    with very many versions is spread over several blocks; the next position
    is found inside each block, and the last version of a key in a block
    takes the first version of the following block when it is the same key
    (a table with one row per block, broadcast).
    """
    events = dedupe_events(changes)
    decoded = decode_changes(events).select(
        F.col("key_id").alias("_id"), F.col("lsn").alias("valid_from_lsn"),
        F.col("commit_ts").alias("valid_from_ts"), F.col("op").alias("_op"),
        *VALUE_COLUMNS)
    base = snapshot.select(
        "_id", F.lit(0).cast("long").alias("valid_from_lsn"),
        F.lit(None).cast("timestamp").alias("valid_from_ts"), F.lit("r").alias("_op"),
        *VALUE_COLUMNS)
    blocked = with_blocks(base.unionByName(decoded), [F.col("_id"), F.col("valid_from_lsn")])
    inside = blocked.withColumn("_next", F.lead("valid_from_lsn").over(
        Window.partitionBy(BLOCK, "_id").orderBy("valid_from_lsn")))
    firsts = blocked.groupBy(BLOCK).agg(F.min(F.struct("_id", "valid_from_lsn")).alias("_first"))
    following = firsts.select(BLOCK, F.lead("_first").over(Window.orderBy(BLOCK)).alias("_nf"))
    joined = inside.join(F.broadcast(following), BLOCK)
    valid_to = F.coalesce(F.col("_next"), F.when(F.col("_nf._id") == F.col("_id"), F.col("_nf.valid_from_lsn")))
    ordered = joined.withColumn("valid_to_lsn", valid_to)
    return ordered.where(F.col("_op") != "d").select(
        "_id", "valid_from_lsn", "valid_to_lsn", "valid_from_ts",
        F.col("valid_to_lsn").isNull().alias("is_current"), *VALUE_COLUMNS)


def reembed_needed(changes: DataFrame, text_of) -> DataFrame:
    """Updates whose rendered text differs between before and after images.

    ``text_of(columns)`` renders the profile text from a list of the nine
    profile Columns of an image.
    """
    events = dedupe_events(changes.where(F.col("op") == "u"))
    before = decode_image(F.col("before"))
    after = decode_image(F.col("after"))
    fields = [name for name, _ in schemas.HOLDER_PROFILE]
    rendered = events.select(
        "lsn", "key_id",
        text_of([before[c] for c in fields]).alias("old_text"),
        text_of([after[c] for c in fields]).alias("new_text"))
    return rendered.where(~F.col("old_text").eqNullSafe(F.col("new_text")))


def feed_gaps(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Events whose before image doesn't fit the version that they replace: ``(lsn, key_id, op, problem, differs)``.

    Versions are dealt by ranges of (key, position), so a key with very many versions spreads over several
    blocks. The first version in a block is held against the last one of the block before.
    """
    start = snapshot.select(F.col("_id").alias("key_id"), F.lit(0).cast("long").alias("lsn"), F.lit("r").alias("op"),
                            F.lit(None).cast(schemas.HOLDER.simpleString()).alias("before"), F.struct(*schemas.HOLDER_COLUMNS).alias("after"))
    events = dedupe_events(changes).select("key_id", "lsn", "op", decode_image(F.col("before")).alias("before"),
                                           decode_image(F.col("after")).alias("after"))
    blocked = with_blocks(start.unionByName(events), [F.col("key_id"), F.col("lsn")])
    left = F.struct("key_id", "op", "after")
    inside = blocked.withColumn("_before", F.lag(left).over(Window.partitionBy(BLOCK, "key_id").orderBy("lsn")))
    lasts = blocked.groupBy(BLOCK).agg(F.max_by(left, F.struct("key_id", "lsn")).alias("_last"))  # one row per block
    earlier = lasts.select(BLOCK, F.lag("_last").over(Window.orderBy(BLOCK)).alias("_last"))
    before = F.coalesce("_before", F.when(F.col("_last.key_id") == F.col("key_id"), F.col("_last")))
    exists = F.coalesce(F.col("_previous.op") != "d", F.lit(False))
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"_previous.after.{c}")), F.lit(c)) for c in schemas.HOLDER_COLUMNS]))
    checked = inside.join(F.broadcast(earlier), BLOCK).withColumn("_previous", before).where("op != 'r'").select(
        "lsn", "key_id", "op", F.when((F.col("op") != "c") & exists, differs).otherwise(F.array().cast("array<string>")).alias("differs"),
        F.when((F.col("op") == "c") & exists, "row_exists").when((F.col("op") != "c") & ~exists, "row_missing").alias("problem"))
    problem = F.coalesce("problem", F.when(F.size("differs") > 0, "row_differs"))
    return checked.select("lsn", "key_id", "op", problem.alias("problem"), "differs").where("problem IS NOT NULL")
