"""Relational building blocks shared by the jobs.

Design notes for large inputs:

* "Latest version per key" is an aggregate of ``max(struct(order...,
  payload...))``, which sorts its rows.  A file split can hold many millions of
  them, so they are first dealt into partitions of limited size, by key.  Adaptive
  execution splits the partition of a key that holds a third of all rows; each
  part is reduced before the parts meet, unlike a ``row_number`` window that
  sorts a whole group in one task.  Grouping on a 64-bit key hash first keeps
  the sort cheap.
* An upsert is one more aggregate over the union of base and update rows,
  keyed like the target table, with the update side ranked first.  One
  shuffle replaces "dedupe base, anti-join, union".
* How to join the crosswalk and base sets is left to Spark, which broadcasts a
  side by its measured bytes and otherwise shuffles, splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.codes import country_of, parse_int, strip_space
from gridloom.settings import HORIZON, MODEL_TIMESLICES


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is largest in ``order``, then ``payload``.

    Null keys are grouped together (nulls equal); null order or payload
    fields sort lowest.  Returns ``key + order + payload`` columns.
    """
    best = F.max(F.struct(*[F.col(c) for c in list(order) + list(payload)])).alias("_best")
    # Not a grouping column: so the parts of a split key are still brought together afterwards.
    dealt = df.select(*key, *order, *payload, F.hash(*key).alias("_near")).hint("rebalance", F.col("_near"))
    return dealt.groupBy(_key_hash(key), *key).agg(best).select(*key, *[F.col("_best." + c).alias(c) for c in list(order) + list(payload)])


#: Share of all rows above which a key counts as hot.
HOT_SHARE = 0.001


def with_latest(df: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str], share: float = HOT_SHARE) -> DataFrame:
    """Every row of ``df`` with the one that :func:`latest` keeps for its key, as the struct ``latest`` (order, then payload).

    The rows are shuffled once, by key.  Keys that hold more than ``share``
    of them are found beforehand (there can't be more than 1 / share); their
    latest rows are sent to every task, and their rows are dealt out evenly.
    """
    nulls = [F.col(c).isNull() for c in key]  # a hash alone skips nulls
    keyed = df.withColumn("_hash", F.xxhash64(*nulls, *key))
    hot = keyed.freqItems(["_hash"], share).select(F.explode("_hash_freqItems").alias("_hash"))
    best = F.struct(*order, *payload)
    # Other keys with the hash of a hot one get their latest row here too.
    settled = keyed.join(F.broadcast(hot), "_hash").groupBy("_hash", *key).agg(F.max(best).alias("_settled"), F.count(F.lit(1)).alias("_n"))
    settled = settled.filter(F.col("_n") > 1).select(*[F.col(c).alias("_k_" + c) for c in ("_hash", *key)], "_settled")
    same = [F.col(c).eqNullSafe(F.col("_k_" + c)) for c in ("_hash", *key)]
    known = keyed.join(F.broadcast(settled), reduce(Column.__and__, same), "left").drop(*["_k_" + c for c in ("_hash", *key)])
    dealt = known.withColumn("_part", F.when(F.col("_settled").isNotNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long")))
    group = Window.partitionBy("_hash", *key, "_part")
    return dealt.withColumn("latest", F.coalesce("_settled", F.max(best).over(group))).drop("_hash", "_settled", "_part")


def _key_hash(key: Sequence[str]) -> Column:
    """A 64-bit hash of the key, grouped on first.

    ``max(struct)`` runs as a sort-based aggregate; with the hash first, the
    sort compares one long and reads the key's strings only for equal hashes.
    The key columns stay in the grouping, so colliding keys are never merged.
    """
    return F.xxhash64(*[F.col(c) for c in key]).alias("_key_hash")


def upsert(base: DataFrame, updates: DataFrame, key: Sequence[str], value: str = "value", order: str = "line_no") -> DataFrame:
    """Replace base rows by update rows with the same key; keep other base rows.

    Among base rows of one key the highest ``order`` wins (the last line of a
    file).  ``updates`` must have one row per key.  Nulls in keys are equal.
    """
    b = base.select(*key, F.lit(0).alias("_rank"), F.col(order).alias("_order"), F.col(value).alias("_value"))
    u = updates.select(*key, F.lit(1).alias("_rank"), F.lit(None).cast("long").alias("_order"), F.col(value).alias("_value"))
    merged = b.unionByName(u).groupBy(_key_hash(key), *key).agg(F.max(F.struct("_rank", "_order", "_value")).alias("_best"))
    return merged.select(*key, F.col("_best._value").alias(value))


def clip_years(df: DataFrame, horizon: tuple[int, int] = HORIZON, col: str = "year") -> DataFrame:
    """Keep rows whose year lies in the horizon (inclusive)."""
    return df.filter(F.col(col).between(horizon[0], horizon[1]))


def years_frame(spark: SparkSession, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """One row per model year (a fixed, small table)."""
    start, end = horizon
    if end < start:
        raise ValueError(f"horizon ends before it starts: {horizon}")
    return spark.range(start, end + 1).select(F.col("id").cast("int").alias("year"))


def model_timeslices(spark: SparkSession) -> tuple[str, ...]:
    """Labels of the model's timeslices, in order.

    Every job takes them from here.  A study with other ones lists them in the
    session setting ``spark.gridloom.timeslices``, separated by commas.
    """
    given = spark.conf.get("spark.gridloom.timeslices", "")
    return tuple(s.strip() for s in given.split(",") if s.strip()) or MODEL_TIMESLICES


def timeslices_frame(spark: SparkSession, slices: Sequence[str] | None = None) -> DataFrame:
    """One row per timeslice label (a fixed, small table), the model's unless given."""
    return spark.createDataFrame([(s,) for s in slices or model_timeslices(spark)], "timeslice string")


def typed_national(national: DataFrame) -> DataFrame:
    """National rows with year and mode parsed to integers."""
    return national.withColumns({
        "year": parse_int("year"),
        "mode_of_operation": parse_int("mode_of_operation"),
    })


def typed_base(base_rows: DataFrame) -> DataFrame:
    """Base rows with year and mode parsed to integers."""
    return base_rows.withColumns({
        "year": parse_int("year"),
        "mode_of_operation": parse_int("mode_of_operation"),
    })


BASE_KEY = ("table_name", "region", "technology", "fuel", "emission", "timeslice", "mode_of_operation", "year")
NATIONAL_KEY = ("country", "param", "technology", "fuel", "emission", "timeslice", "mode_of_operation", "year")


def current_base(base_rows: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Base rows reduced to one row per key, the highest line winning.

    Columns: BASE_KEY + line_no + value.
    """
    rows = base_rows
    if tables is not None:
        rows = rows.filter(F.col("table_name").isin(list(tables)))
    return latest(typed_base(rows), BASE_KEY, ["line_no"], ["value"])


def flatten_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """One row per distinct (node, kind, code, source) of the nested crosswalk.

    A null or empty list, or a null element, gives no row; a name listed
    twice in one list gives one row.  Names are kept exactly as written.
    """
    return (
        crosswalk.select("node", "kind", "code", F.explode("sources").alias("source"))
        .filter(F.col("source").isNotNull())
        .distinct()
        .withColumn("country", country_of("node"))
        .select("node", "country", "kind", "code", "source")
    )


def members(base_members: DataFrame, set_name: str | None = None) -> DataFrame:
    """Trimmed, non-empty set members with their first line (set_name, member, first_line)."""
    rows = base_members
    if set_name is not None:
        rows = rows.filter(F.col("set_name") == set_name)
    return (
        rows.select("set_name", strip_space("value").alias("member"), "line_no")
        .filter(F.length("member") > 0)
        .groupBy("set_name", "member")
        .agg(F.min("line_no").alias("first_line"))
    )


def timeslice_labels(seasons: DataFrame, dayparts: DataFrame) -> DataFrame:
    """Timeslices as the product of season and daypart labels, season first (S1D1 ... S2D4).

    Both inputs have label and ord.  The result has timeslice, an ``ord`` that
    puts them in season-major order, and the other columns of both inputs.
    """
    s = seasons.withColumnsRenamed({"label": "_season", "ord": "_season_ord"})
    d = dayparts.withColumnsRenamed({"label": "_part", "ord": "_part_ord"})
    return s.crossJoin(F.broadcast(d)).withColumns({
        "timeslice": F.concat("_season", "_part"), "ord": F.struct("_season_ord", "_part_ord", "_season", "_part"),
    }).drop("_season", "_part", "_season_ord", "_part_ord")
