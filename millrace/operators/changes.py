"""Applying a log of row changes (insert, update, delete) to a keyed snapshot.

A Parquet snapshot cannot be updated in place, so changes are applied as joins and the new
snapshot is written with ``sinks.tables.replace_table``.  Every step is an equi-join or a
decomposable aggregate on the account id; one id with very many edits is pre-aggregated per
task before the shuffle, and adaptive execution splits a skewed join partition.

Edits are ordered by ``(edited_at, edit_id)``.  Comparisons on that pair are done with a
struct, which Spark orders field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.ids import with_positions



def _edit_order():
    return F.struct(F.col("edited_at"), F.col("edit_id"))

_EDIT_ORDER_TYPE = T.StructType([T.StructField("edited_at", T.TimestampType()), T.StructField("edit_id", T.LongType())])


def new_accounts(snapshot: DataFrame, inserts: DataFrame) -> DataFrame:
    """Accounts created by insert edits: the k-th insert gets id ``max(snapshot.id) + k``.

    Result columns: ``id, name, email, created_at, _ckey`` where ``_ckey`` is the insert's
    position in the edit order (so later edits can tell whether the account existed yet).
    """
    top = snapshot.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).scalar()
    ranked = with_positions(inserts.select("edit_id", "edited_at", "name", "email"), ["edited_at", "edit_id"], col="_k")
    return ranked.select(
        (F.lit(top) + F.col("_k")).cast("bigint").alias("id"),
        "name",
        "email",
        F.col("edited_at").alias("created_at"),
        _edit_order().alias("_ckey"),
    )


def insert_accounts(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """The snapshot plus one new account per insert edit."""
    inserts = edits.where(F.col("action") == "insert")
    return snapshot.select("id", "name", "email", "created_at").unionByName(new_accounts(snapshot, inserts).drop("_ckey"))


def latest_updates(edits: DataFrame) -> DataFrame:
    """Per target id, the (name, email) of the update that comes last in edit order."""
    updates = edits.where((F.col("action") == "update") & F.col("user_id").isNotNull())
    return updates.groupBy(F.col("user_id").alias("id")).agg(
        F.max_by(F.struct("name", "email"), _edit_order()).alias("_new")
    )


def overlay(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace name and email where ``changes`` has a row for the id, NULLs included."""
    joined = snapshot.join(changes, "id", "left")
    matched = F.col("_new").isNotNull()
    return joined.select(
        "id",
        F.when(matched, F.col("_new.name")).otherwise(F.col("name")).alias("name"),
        F.when(matched, F.col("_new.email")).otherwise(F.col("email")).alias("email"),
        "created_at",
    )


def update_accounts(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply update edits: the latest per id wins; unknown ids change nothing."""
    return overlay(snapshot.select("id", "name", "email", "created_at"), latest_updates(edits))


def delete_accounts(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove accounts named by delete edits; unknown or repeated ids change nothing."""
    deletes = edits.where((F.col("action") == "delete") & F.col("user_id").isNotNull())
    return snapshot.join(deletes.select(F.col("user_id").alias("id")), "id", "left_anti")


def lookup_accounts(snapshot: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Accounts whose id appears in ``ids``; repeats return one row, unknown ids nothing."""
    return snapshot.join(ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()), "id", "left_semi")


def _effective_changes(snapshot: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All accounts that ever exist, the updates that change one, and each deleted account's delete.

    An update or delete changes an account only if the account exists at that moment: after
    its creation (snapshot accounts exist from the start) and before its first delete.
    """
    base = snapshot.select("id", "name", "email", "created_at", F.lit(None).cast(_EDIT_ORDER_TYPE).alias("_ckey"))
    created = new_accounts(snapshot, edits.where(F.col("action") == "insert"))
    accounts = base.unionByName(created)
    targeted = (
        edits.where(F.col("action").isin("update", "delete") & F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("id"), "action", "name", "email", _edit_order().alias("_ekey"))
    )
    alive = targeted.join(accounts.select("id", "_ckey"), "id").where(
        F.col("_ckey").isNull() | (F.col("_ekey") > F.col("_ckey"))
    )
    first_delete = alive.where(F.col("action") == "delete").groupBy("id").agg(F.min("_ekey").alias("_dkey"))
    updates = (
        alive.where(F.col("action") == "update")
        .join(first_delete, "id", "left")
        .where(F.col("_dkey").isNull() | (F.col("_ekey") < F.col("_dkey")))
    )
    return accounts, updates, first_delete


def apply_edit_log(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes in edit order and return the resulting accounts."""
    accounts, updates, first_delete = _effective_changes(snapshot, edits)
    latest = updates.groupBy("id").agg(F.max_by(F.struct("name", "email"), F.col("_ekey")).alias("_new"))
    remaining = accounts.drop("_ckey").join(first_delete.select("id"), "id", "left_anti")
    return overlay(remaining, latest)


def account_history(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of every account with the time span in which it was valid.

    ``version`` counts from 1 per account.  A version ends with the next update or the account's
    delete; ``valid_to`` is NULL while neither follows, so those rows are the accounts that
    ``apply_edit_log`` leaves.  Versions are numbered within an account's hours, and the hours by
    a table of their own, so an account with very many edits is spread over tasks.
    """
    accounts, updates, first_delete = _effective_changes(snapshot, edits)
    first = accounts.select("id", "name", "email", F.col("created_at").alias("valid_from"), F.lit(None).cast(_EDIT_ORDER_TYPE).alias("_order"))
    later = updates.select("id", "name", "email", F.col("_ekey.edited_at").alias("valid_from"), F.col("_ekey").alias("_order"))
    # Updates may carry times before the snapshot account's creation, so its first version has an hour of its own.
    hour = F.date_trunc("hour", F.col("_order.edited_at"))
    versions = first.unionByName(later).withColumn("_hour", hour)
    in_hour = Window.partitionBy("id", "_hour").orderBy("_order")
    numbered = versions.withColumns({"_place": F.row_number().over(in_hour), "_next": F.lead("valid_from").over(in_hour)})
    by_hour = Window.partitionBy("id").orderBy("_hour")
    hours = versions.groupBy("id", "_hour").agg(F.count("*").alias("_rows"), F.min("_order.edited_at").alias("_from"))
    hours = hours.select(
        F.col("id").alias("_id"),
        F.col("_hour").alias("_own_hour"),
        (F.sum("_rows").over(by_hour) - F.col("_rows")).alias("_before"),
        F.lead("_from").over(by_hour).alias("_next_hour"),
    )
    placed = numbered.join(hours, (F.col("id") == F.col("_id")) & F.col("_hour").eqNullSafe(F.col("_own_hour"))).join(first_delete, "id", "left")
    return placed.select(
        "id",
        (F.col("_before") + F.col("_place")).cast("int").alias("version"),
        "name",
        "email",
        "valid_from",
        F.coalesce("_next", "_next_hour", F.col("_dkey.edited_at")).alias("valid_to"),
    )


def merge_fetched(snapshot: DataFrame, fetched: DataFrame) -> DataFrame:
    """The snapshot with name and email of all fetched accounts replaced, NULLs included, and unknown ones added.

    ``fetched`` has one row per id: ``id, name, email, fetched_at``, the last of which is the creation
    time of an added account.  Merging the same rows again changes nothing.
    """
    known = snapshot.select("id", F.struct("name", "email", "created_at").alias("_old"))
    both = known.join(fetched.select("id", F.struct("name", "email", "fetched_at").alias("_new")), "id", "full")
    value = {name: F.when(F.col("_new").isNotNull(), F.col(f"_new.{name}")).otherwise(F.col(f"_old.{name}")) for name in ("name", "email")}
    created = F.when(F.col("_old").isNotNull(), F.col("_old.created_at")).otherwise(F.col("_new.fetched_at"))
    return both.select("id", value["name"].alias("name"), value["email"].alias("email"), created.alias("created_at"))
