"""Records that name a person, for access requests.

Tables name users by id or by e-mail address.  All records are brought to one
form with the key they name someone by, and meet the users in a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.common import js_trim
from runlens.functions.redaction import redact_json
from runlens.sources.tables import read_latest, write_version

# Never part of an export, whatever table they are in.
HIDDEN = ("token", "encrypted_secrets_json")
STORED = "personal_data"
BUCKETS = 32


def _id(column: str) -> Column:
    return F.concat(F.lit("id:"), F.col(column))


def _address(column: str) -> Column:
    """Key of an e-mail address: trimmed, in lower case; none if blank."""
    address = F.lower(js_trim(column))
    return F.when(address != "", F.concat(F.lit("mail:"), address))


def _records(table: DataFrame, recorded_at: str, **relations: Column) -> DataFrame:
    """Rows of ``table`` as JSON, once for each relation and the key that it has.

    The first column identifies a record.
    """
    shown = F.to_json(F.struct(*[c for c in table.columns if c not in HIDDEN]), {"ignoreNullFields": "false"})
    named = F.array(*[F.struct(F.lit(name).alias("relation"), key.alias("key")) for name, key in relations.items()])
    return table.select(
        F.col(table.columns[0]).cast("string").alias("record_id"),
        F.col(recorded_at).alias("recorded_at"),
        shown.alias("record"),
        F.inline(F.filter(named, lambda n: n["key"].isNotNull())),
    )


def personal_data(
    users: DataFrame, log: DataFrame, sign_ins: DataFrame, invites: DataFrame,
    credentials: DataFrame, history: DataFrame, requests: DataFrame,
) -> DataFrame:
    """Every record that names a user, by its relation to them.

    Ids match exactly, e-mail addresses trimmed and whatever their case, so a
    record can name several users.  ``record`` has the record's columns as JSON,
    without tokens and sealed secrets and with request payloads redacted; ``log`` is
    the activity log, whose metadata is redacted already.
    """
    payload = requests.withColumn("payload", redact_json("payload", invalid="keep"))
    records = [
        _records(users, "created_at", self=_id("id")),
        _records(log, "created_at", event=_id("user_id")),
        _records(sign_ins, "attempted_at", sign_in=_address("email")),
        _records(invites, "created_at", invitee=_address("email"), inviter=_id("invited_by")),
        _records(credentials, "created_at", credential=_id("user_id")),
        _records(history, "created_at", billing_actor=_id("actor_user_id")),
        _records(payload, "requested_at", requester=_id("actor_user_id"), target=_id("target_id")),
    ]
    found = records[0]
    for more in records[1:]:
        found = found.unionByName(more)
    keys = users.select(F.col("id").alias("user_id"), F.explode(F.array(_id("id"), _address("email"))).alias("key"))
    return found.join(keys.filter(F.col("key").isNotNull()), "key").select("user_id", "relation", "record_id", "recorded_at", "record")


def _bucket(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


def store_personal_data(records: DataFrame, spark: SparkSession) -> DataFrame:
    """Write an export so that one user's part is in few files, sorted by user.

    Each bucket of users is a folder.  A bucket's rows are dealt to several tasks,
    so that a user with very many records does not keep a single one busy.
    """
    deal = F.pmod(F.xxhash64("record_id"), F.lit(8))
    laid_out = records.withColumn("bucket", _bucket(F.col("user_id"))).repartition("bucket", deal).sortWithinPartitions("bucket", "user_id")
    return write_version(laid_out, spark, STORED, partition_by=["bucket"]).drop("bucket")


def read_personal_data(spark: SparkSession, user_id: str) -> DataFrame:
    """One user's records of the latest export; reads the files of their bucket only."""
    stored = read_latest(spark, STORED)
    return stored.filter((F.col("bucket") == _bucket(F.lit(user_id))) & (F.col("user_id") == user_id)).drop("bucket")
