"""The contact table: validated phone records, upserts and missing-phone lookups.

All steps are joins and aggregates keyed by ``user_id``; a batch is first
reduced to one record per player, so an upsert is one full outer join of the
stored table with the batch, written as a new table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.clean import clean_id, not_blank, wall_clock
from playerlens.session import stored_step

CONTACT_COLUMNS = ("user_id", "mobile_number", "nick_name", "source", "first_seen_at", "updated_at")
# Markers that make a file's first row a header (compared lower-cased).
HEADER_MARKERS = ("uid", "userid", "user_id", "mobile", "phone", "id", "用户", "手机号")
# ID texts that mean "no ID".
NO_ID_TEXTS = ("-", "None", "null", "NULL")
MISSING_PHONES = ("", "-", "--")
LOOKUP_SOURCE = "api:queryUsersWithFile"

_WS = r"(?U)^\s+|\s+$"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _WS, "")


def normalize_value(c: Column) -> Column:
    """Strip white space, outer double quotes, outer apostrophes, white space; drop ``.0`` after digits."""
    x = _strip_ws(F.coalesce(c, F.lit("")))
    x = F.btrim(x, F.lit('"'))
    x = F.btrim(x, F.lit("'"))
    x = _strip_ws(x)
    return F.when(x.rlike(r"(?U)^\d+\.0$"), F.regexp_replace(x, r"\.0$", "")).otherwise(x)


def normalize_id(c: Column) -> Column:
    """A contact ID: ``normalize_value``, with ``-``, ``None``, ``null``, ``NULL`` meaning empty."""
    x = normalize_value(c)
    return F.when(x.isin(*NO_ID_TEXTS), F.lit("")).otherwise(x)


def normalize_nick(c: Column) -> Column:
    return _strip_ws(F.coalesce(c, F.lit("")))


def phone_status(phone: Column) -> Column:
    """``missing`` (empty, ``-``, ``--``), ``masked`` (contains ``*``) or ``valid``."""
    return (
        F.when(phone.isin(*MISSING_PHONES), "missing")
        .when(phone.contains("*"), "masked")
        .otherwise("valid")
    )


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def contact_cells(text_rows: DataFrame, xlsx_rows: DataFrame) -> DataFrame:
    """Text and spreadsheet rows as (path, row_no, cells)."""
    sheet = xlsx_rows.select(
        "path", "row_no", F.array(F.coalesce("cell_a", F.lit("")), F.coalesce("cell_b", F.lit(""))).alias("cells"))
    return text_rows.select("path", "row_no", "cells").unionByName(sheet)


def classify_contact_rows(cells: DataFrame) -> DataFrame:
    """Every row with its normalised fields and its fate: ``valid``, ``skipped`` or ``header``."""
    first_row = F.min("row_no").over(Window.partitionBy("path"))
    uid = normalize_id(F.col("cells")[0])
    phone = normalize_value(F.col("cells")[1])
    nick = F.when(F.size("cells") > 2, normalize_nick(F.col("cells")[2])).otherwise(F.lit(""))
    label = F.lower(F.concat_ws(" ", uid, phone))
    looks_header = F.exists(F.array(*[F.lit(m) for m in HEADER_MARKERS]), lambda m: label.contains(m)) & ~(
        uid.rlike(r"(?U)^\d+$") & phone.rlike(r"(?U)^\d+$"))
    short = F.size("cells") < 2
    fate = (
        F.when(short, "skipped")
        .when((F.col("row_no") == first_row) & looks_header, "header")
        .when((uid == "") | (phone_status(phone) != "valid"), "skipped")
        .otherwise("valid")
    )
    return cells.select(
        "path", "row_no",
        F.when(~short, uid).alias("user_id"), F.when(~short, phone).alias("mobile_number"),
        F.when(~short, nick).alias("nick_name"),
        F.concat(F.lit("import_dir:"), _file_name(F.col("path"))).alias("source"),
        fate.alias("fate"),
    )


def contact_records(cells: DataFrame) -> DataFrame:
    """Validated (player, phone, nickname) records with their file and row."""
    return classify_contact_rows(cells).where(F.col("fate") == "valid").select(
        "path", F.col("row_no").cast("bigint"), "user_id", "mobile_number", "nick_name", "source")


def contact_import_stats(cells: DataFrame) -> DataFrame:
    """Per file and in total: valid, skipped and distinct valid players (summed per file in the total)."""
    rows = classify_contact_rows(cells)
    per_file = rows.groupBy("path").agg(
        F.count_if(F.col("fate") == "valid").alias("valid"),
        F.count_if(F.col("fate") == "skipped").alias("skipped"),
        F.countDistinct(F.when(F.col("fate") == "valid", F.col("user_id"))).alias("upserted"),
    )
    total = per_file.agg(
        F.lit(None).cast("string").alias("path"),
        F.sum("valid").alias("valid"), F.sum("skipped").alias("skipped"), F.sum("upserted").alias("upserted"))
    cast = [F.col("path")] + [F.col(c).cast("bigint").alias(c) for c in ("valid", "skipped", "upserted")]
    return per_file.select(*cast).unionByName(total.select(*cast))


def last_contact_in_batch(records: DataFrame) -> DataFrame:
    """One record per (file, player): the one with the greatest row number, taken whole."""
    latest = F.max(F.struct("row_no", "mobile_number", "nick_name", "source"))
    return records.groupBy("path", "user_id").agg(latest.alias("_r")).select(
        "path", "user_id", "_r.mobile_number", "_r.nick_name", "_r.source")


def batch_from_files(per_file: DataFrame) -> DataFrame:
    """Fold per-file records in path order: the last file's phone and source win; the
    nickname is the last non-empty one, so it survives a later file that leaves it empty."""
    phone = F.max(F.struct("path", "mobile_number", "source"))
    nick = F.max(F.when(F.col("nick_name") != "", F.struct("path", "nick_name")))
    return per_file.groupBy("user_id").agg(phone.alias("_p"), nick.alias("_n")).select(
        "user_id", "_p.mobile_number", F.coalesce(F.col("_n.nick_name"), F.lit("")).alias("nick_name"), "_p.source")


def upsert_contacts(stored: DataFrame, batch: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Apply a batch (one record per player) to the stored contacts.

    Matched players take the batch's phone, source and run time, keeping their
    nickname when the batch's is empty and their ``first_seen_at``; new players
    are inserted with both times = run time and an empty nickname as NULL.
    """
    now = wall_clock(run_time)
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in CONTACT_COLUMNS])
    b = batch.select(F.col("user_id").alias("b_user_id"), F.col("mobile_number").alias("b_mobile"),
                     F.col("nick_name").alias("b_nick"), F.col("source").alias("b_source"), F.lit(True).alias("_in_batch"))
    j = s.join(b, s["s_user_id"] == b["b_user_id"], "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    matched = in_batch & F.col("s_user_id").isNotNull()
    new_nick_empty = F.col("b_nick").isNull() | (F.col("b_nick") == "")
    return j.select(
        F.coalesce("s_user_id", "b_user_id").alias("user_id"),
        F.when(in_batch, F.col("b_mobile")).otherwise(F.col("s_mobile_number")).alias("mobile_number"),
        F.when(~in_batch, F.col("s_nick_name"))
        .when(matched & new_nick_empty, F.col("s_nick_name"))
        .when(new_nick_empty, F.lit(None).cast("string"))
        .otherwise(F.col("b_nick")).alias("nick_name"),
        F.when(in_batch, F.col("b_source")).otherwise(F.col("s_source")).alias("source"),
        F.when(matched | ~in_batch, F.col("s_first_seen_at")).otherwise(now).alias("first_seen_at"),
        F.when(in_batch, now).otherwise(F.col("s_updated_at")).alias("updated_at"),
    )


def merge_contact_tables(current: DataFrame, older: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Merge an older contact table into the current one (older rows act as the batch)."""
    now = wall_clock(run_time)
    olds = older.where(F.col("user_id").isNotNull() & (F.trim("user_id") != ""))
    one = olds.groupBy("user_id").agg(F.max(F.struct(*[c for c in CONTACT_COLUMNS if c != "user_id"])).alias("_o"))
    o = one.select(F.col("user_id").alias("o_user_id"), *[F.col(f"_o.{c}").alias(f"o_{c}") for c in CONTACT_COLUMNS[1:]],
                   F.lit(True).alias("_in_old"))
    s = current.select(*[F.col(c).alias(f"s_{c}") for c in CONTACT_COLUMNS])
    j = s.join(o, s["s_user_id"] == o["o_user_id"], "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    matched = in_old & F.col("s_user_id").isNotNull()
    inserted = in_old & F.col("s_user_id").isNull()
    old_nick_empty = F.col("o_nick_name").isNull() | (F.col("o_nick_name") == "")
    return j.select(
        F.coalesce("s_user_id", "o_user_id").alias("user_id"),
        F.when(in_old, F.col("o_mobile_number")).otherwise(F.col("s_mobile_number")).alias("mobile_number"),
        F.when(~in_old, F.col("s_nick_name"))
        .when(matched & old_nick_empty, F.col("s_nick_name"))
        .otherwise(F.col("o_nick_name")).alias("nick_name"),
        F.when(in_old, F.col("o_source")).otherwise(F.col("s_source")).alias("source"),
        F.when(inserted, F.coalesce("o_first_seen_at", now)).otherwise(F.col("s_first_seen_at")).alias("first_seen_at"),
        F.when(inserted, F.coalesce("o_updated_at", now)).when(matched, now).otherwise(F.col("s_updated_at"))
        .alias("updated_at"),
    )


def contact_view(contacts: DataFrame) -> DataFrame:
    """Display projection of the contact table (phones unmasked; published only on request)."""
    return contacts.select(
        "user_id", F.col("mobile_number").alias("mobile"), F.col("nick_name").alias("nickname"),
        "source", "first_seen_at", "updated_at")


#: Engagement states of players who are slipping away or gone.
SLIPPING = ("slowing", "high_risk", "lost")


def outreach_list(overview: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per phone at which a player who is slipping away or lost can be reached.

    The stored phone counts if it is valid, else the exported one. Of players who
    share a phone, the one who paid most is called, then the least ID.
    """
    stored = contacts.select(F.col("user_id").alias("stored_id"), normalize_value(F.col("mobile_number")).alias("stored_phone"), "nick_name")
    slipping = overview.where(F.col("state_4").isin(*SLIPPING)).withColumn("exported_phone", normalize_value(F.col("phone"))).drop("phone")
    valid = lambda phone: F.when(phone_status(F.col(phone)) == "valid", F.col(phone))
    reached = (slipping.join(stored, F.col("user_id") == F.col("stored_id"), "left").withColumn("phone", F.coalesce(valid("stored_phone"), valid("exported_phone")))
               .where(F.col("phone").isNotNull()))
    first = F.row_number().over(Window.partitionBy("phone").orderBy(F.desc_nulls_last("total_recharge_amount"), "user_id"))
    return reached.withColumn("place", first).where("place = 1").select(
        "phone", "user_id", "nick_name", "state_4", "lifecycle_tag", "reason_code", "profit_reason_tag", "pay_friction_tag", "total_recharge_amount")


MODES = {
    "daily": ("user_reg_daily", "user_login_daily"),
    "realtime": ("user_reg_realtime", "user_login_realtime"),
    "all": ("user_reg_", "user_login_"),
}


def missing_phone_users(raw_users: DataFrame, ledger: DataFrame, load_date: dt.date, mode: str = "daily",
                        include_masked: bool = False) -> DataFrame:
    """Distinct players of a load date's user exports whose phone needs a lookup.

    The ledger rows of the date (bounded by the files of one day) are broadcast
    into the join that tags each raw row with its file's variant.
    """
    if mode not in MODES:
        return raw_users.sparkSession.createDataFrame([], "user_id string")
    reg_prefix, login_prefix = MODES[mode]
    files = ledger.where((F.col("dt") == F.lit(load_date)) & (F.col("source") == "user")).select(
        F.col("filename").alias("source_file"), F.col("hash").alias("file_hash"), "task_variant").distinct()
    rows = raw_users.where(F.col("dt") == F.lit(load_date)).join(F.broadcast(files), ["source_file", "file_hash"])
    phone = _strip_ws(F.col("phone"))
    missing = F.col("phone").isNull() | phone.isin("", "-")
    masked = F.col("phone").contains("*")
    is_reg = F.col("task_variant").startswith(reg_prefix)
    is_login = F.col("task_variant").startswith(login_prefix)
    wanted = (is_reg & (missing | masked)) | (is_login & (missing | (masked if include_masked else F.lit(False))))
    ids = rows.where(wanted).select(normalize_id(clean_id("user_id")).alias("user_id"))
    return ids.where(not_blank("user_id")).distinct()


def global_rank(df: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Rank rows 1..n by ``order_col`` without gathering them into one task.

    Rows are range-partitioned and stored with their partition; each partition
    numbers its rows, and a running total over the per-partition counts (one row
    per partition) gives each partition its offset. As numbering and counting read
    the same stored rows, a repeated task can't repeat or skip a rank.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tagged = stored_step(df.repartitionByRange(parts, order_col).withColumn("_pid", F.spark_partition_id()), "ranked")
    local = tagged.withColumn("_i", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_i")).cast("bigint")).drop(
        "_pid", "_i", "_off")


def worklist_top_k(missing: DataFrame, k: int = 0) -> DataFrame:
    """The first ``k`` IDs in text (code point) order, ranked from 1; ``k`` = 0 keeps all."""
    ids = missing.select("user_id").distinct()
    if k and k > 0:
        top = ids.orderBy("user_id").limit(k)
        return top.select(F.row_number().over(Window.orderBy("user_id")).cast("bigint").alias("rank"), "user_id")
    return global_rank(ids, "user_id").select("rank", "user_id")


def directory_matches(worklist: DataFrame, directory: DataFrame) -> DataFrame:
    """(user_id, status, mobile_number, nick_name) per worklist player from the phone directory."""
    d = directory.select(
        normalize_id(F.col("id")).alias("_id"), normalize_value(F.col("mobile_number")).alias("_phone"),
        normalize_nick(F.col("nick_name")).alias("_nick"))
    valid = d.where((F.col("_id") != "") & (phone_status(F.col("_phone")) == "valid"))
    best = valid.groupBy("_id").agg(F.max(F.struct("_phone", "_nick")).alias("_b"))
    j = worklist.select("user_id").join(best, worklist["user_id"] == best["_id"], "left")
    return j.select(
        "user_id",
        F.when(F.col("_b").isNotNull(), "resolved").otherwise("unresolved").alias("status"),
        F.col("_b._phone").alias("mobile_number"), F.col("_b._nick").alias("nick_name"))


def resolved_batch(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("status") == "resolved").select(
        "user_id", "mobile_number", "nick_name", F.lit(LOOKUP_SOURCE).alias("source"))
