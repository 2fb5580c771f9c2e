"""Jobs over the existing base model: current rows, sets, files and documents."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.codes import parse_int
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import BASE_KEY, current_base, members, typed_base
from gridloom.schema import LONG_INDEX, index_of
from gridloom.session import scratch_path
from gridloom.settings import CONFIGURED_EMISSIONS, DOCUMENT_BUNDLE_SIZE, GLOBAL_REGION, POWER_UNIT_CONSTANT
from gridloom.sources.model_files import (
    WRITE_OPTIONS, parameter_frame, read_members, read_parameter, write_parameter, write_set)
from gridloom.sources.tables import Inputs, store


def current_base_rows_from(base_rows: DataFrame) -> DataFrame:
    """One row per base key, the highest line winning, years and modes typed."""
    return current_base(base_rows).select(*BASE_KEY, "value")


def current_base_rows(spark: SparkSession, root: str) -> DataFrame:
    """The base model as it stands: one row per key, the last line winning."""
    return current_base_rows_from(Inputs(spark, root).base_rows)


def base_duplicate_keys_from(base_rows: DataFrame) -> DataFrame:
    """Base keys written on more than one line, and whether their values disagree."""
    return (
        typed_base(base_rows)
        .groupBy(*BASE_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("value").alias("distinct_values"),
            F.max(F.struct("line_no", "value")).alias("_last"),
        )
        .filter(F.col("lines") >= 2)
        .select(*BASE_KEY, "lines", "distinct_values", F.col("_last.value").alias("kept_value"))
    )


def base_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Base keys written on several lines, to review conflicting values before a run."""
    return base_duplicate_keys_from(Inputs(spark, root).base_rows)


def base_set_members(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed members of every base set with the first line that gives them."""
    return members(Inputs(spark, root).base_members)


def power_unit_constants_from(base_members: DataFrame) -> DataFrame:
    """CapacityToActivityUnit rebuilt as the power unit constant of every PWR technology."""
    return (
        members(base_members, "TECHNOLOGY")
        .filter(F.col("member").startswith("PWR"))
        .select(F.lit(GLOBAL_REGION).alias("region"), F.col("member").alias("technology"),
                F.lit(POWER_UNIT_CONSTANT).alias("value"))
    )


def power_unit_constants(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the CapacityToActivityUnit that replaces the base table: one row per power technology of the base sets."""
    return store(power_unit_constants_from(Inputs(spark, root).base_members), "CapacityToActivityUnit", folder)


def reconcile_emissions_from(base_members: DataFrame, configured=CONFIGURED_EMISSIONS) -> DataFrame:
    """Every emission of the base set or the spec, once, with where it occurs."""
    spark = base_members.sparkSession
    base = members(base_members, "EMISSION").select(F.col("member").alias("emission"), F.lit(True).alias("in_base"))
    conf = spark.createDataFrame([(e,) for e in configured], "emission string").distinct().withColumn("configured", F.lit(True))
    both = base.join(conf, "emission", "full_outer")
    return both.select(
        "emission",
        F.coalesce("in_base", F.lit(False)).alias("in_base"),
        F.coalesce("configured", F.lit(False)).alias("configured"),
    )


def reconcile_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Configured and base emissions side by side, so each is written once."""
    return reconcile_emissions_from(Inputs(spark, root).base_members)


def ordered_members(base_members: DataFrame, set_name: str | None = None) -> DataFrame:
    """Set members numbered from 1 by first line, ties by member (set_name, member, first_line, position)."""
    return number_rows(members(base_members, set_name), ["set_name"], ["first_line", "member"], start=1)


def merged_sets(base_members: DataFrame, added: DataFrame) -> DataFrame:
    """Base members first, then the ``added`` ones that their set lacks, numbered on from there.

    ``added`` has set_name, member, ord and name.  A member added several times
    is placed, and named, by its lowest ``ord``.  Returns set_name, member,
    position, origin ('base' or 'new') and name.
    """
    base = ordered_members(base_members).select(
        "set_name", "member", "position", F.lit("base").alias("origin"), F.lit(None).cast("string").alias("name"))
    last = base.groupBy("set_name").agg(F.max("position").alias("last"))
    firsts = (
        added.filter(F.col("member").isNotNull())
        .groupBy("set_name", "member").agg(F.min(F.struct("ord", "name")).alias("_f"))
        .select("set_name", "member", "_f.ord", "_f.name")
    )
    new = number_rows(firsts.join(base, ["set_name", "member"], "left_anti"), ["set_name"], ["ord", "member"], start=1)
    return base.unionByName(new.join(last, "set_name", "left").select(
        "set_name", "member", (F.col("position") + F.coalesce("last", F.lit(0))).alias("position"),
        F.lit("new").alias("origin"), "name"))


def merge_technology_set_from(base_members: DataFrame, transformations: DataFrame) -> DataFrame:
    """Base technologies first, then new transformation technologies, each with a position."""
    added = transformations.select(F.lit("TECHNOLOGY").alias("set_name"), F.col("technology").alias("member"), "ord", "name")
    return merged_sets(base_members.filter(F.col("set_name") == "TECHNOLOGY"), added).drop("set_name")


def merge_technology_set(spark: SparkSession, root: str) -> DataFrame:
    """The technology set after adding configured transformation technologies."""
    inp = Inputs(spark, root)
    return merge_technology_set_from(inp.base_members, inp.spec_transformations)


def ratio_edges(base_rows: DataFrame) -> DataFrame:
    """Current InputActivityRatio / OutputActivityRatio rows of the base."""
    return current_base(base_rows, ["InputActivityRatio", "OutputActivityRatio"])


def dangling_commodities_from(base_rows: DataFrame) -> DataFrame:
    """Fuels some technology consumes but none produces."""
    edges = ratio_edges(base_rows).filter(
        F.col("fuel").isNotNull() & F.col("value").isNotNull() & (F.col("value") != 0))
    produced = edges.filter(F.col("table_name") == "OutputActivityRatio").select("fuel").distinct()
    consumed = edges.filter(F.col("table_name") == "InputActivityRatio")
    return (
        consumed.join(produced, "fuel", "left_anti")
        .groupBy("fuel")
        .agg(F.countDistinct("technology").alias("consumers"),
             F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )


def dangling_commodities(spark: SparkSession, root: str) -> DataFrame:
    """Fuels the base model consumes but never produces (infeasible or idle chains)."""
    return dangling_commodities_from(Inputs(spark, root).base_rows)


def undeclared_members_from(base_rows: DataFrame, base_members: DataFrame) -> DataFrame:
    """Members that current base rows use although their set doesn't declare them, with the rows using each."""
    whole = ("year", "mode_of_operation")
    used = F.explode(F.array(*[
        F.struct(F.lit(c.upper()).alias("set_name"), F.col(c).cast("string").alias("member")) for c in LONG_INDEX]))
    uses = (
        current_base(base_rows).select("table_name", used.alias("u")).select("table_name", "u.*")
        .filter(F.col("member").isNotNull())
        .groupBy("table_name", "set_name", "member").agg(F.count(F.lit(1)).alias("uses"))
    )
    # Years and modes are compared as integers: a declared '2.0' is 2.
    number = F.col("set_name").isin([c.upper() for c in whole])
    declared = members(base_members).select(
        "set_name", F.when(number, parse_int("member").cast("string")).otherwise(F.col("member")).alias("member"))
    return uses.join(declared, ["set_name", "member"], "left_anti").select("table_name", "set_name", "member", "uses")


def undeclared_members(spark: SparkSession, root: str) -> DataFrame:
    """Technologies, fuels and other members that base tables use but no set declares, which stops a solver's import."""
    inp = Inputs(spark, root)
    return undeclared_members_from(inp.base_rows, inp.base_members)


# ---------------------------------------------------------------- files

# Files written at the same time by one model write.
WRITE_THREADS = 8


def file_columns(parameters: DataFrame) -> dict[str, list[str]]:
    """Index columns of each table's file: the table's own, and any other in which a row has something."""
    used = parameters.groupBy("table_name").agg(*[F.bool_or(F.col(c).isNotNull()).alias(c) for c in LONG_INDEX])
    return {r.table_name: [*index_of(r.table_name), *(c for c in LONG_INDEX if r[c] and c not in index_of(r.table_name))] for r in used.collect()}


def write_model(parameters: DataFrame, sets: DataFrame, folder: str, tables: list[str], set_names: list[str]) -> DataFrame:
    """Write a long model as one headed file per table and per set.

    ``parameters`` is long (table_name, index columns, value), ``sets`` is
    (set_name, member, position).  ``tables`` and ``set_names`` list what to
    write, so a table with no rows still gets a header-only file.
    Returns one row per file: name, kind and rows written.
    """
    spark = parameters.sparkSession
    # Written once in one folder per table, so that each file below reads only its own
    # rows; adaptive execution splits a large table over many tasks.
    by_table = scratch_path(spark, "by-table")
    parameters.hint("rebalance", F.col("table_name")).write.partitionBy("table_name").parquet(by_table)
    parameters = spark.read.schema(parameters.schema).parquet(by_table)
    sets = store(sets, "sets")
    if "name" in sets.columns:
        write_names(sets, folder)

    columns = file_columns(parameters)

    def write_table(t: str) -> None:
        write_parameter(parameter_frame(parameters.filter(F.col("table_name") == t), t, columns.get(t)), folder, t)

    def write_one_set(s: str) -> None:
        write_set(sets.filter(F.col("set_name") == s).orderBy("position"), folder, s)

    # One job per file; submitted together so small tables do not leave the cluster idle.
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(write_table, t) for t in tables] + [pool.submit(write_one_set, s) for s in set_names]
        for f in futures:
            f.result()

    def counts(rows: DataFrame, column: str, names: list[str], kind: str) -> DataFrame:
        found = rows.groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
        return spark.createDataFrame([(t,) for t in names], "name string").join(found, "name", "left").select(
            "name", F.lit(kind).alias("kind"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))

    return counts(parameters, "table_name", tables, "parameter").unionByName(counts(sets, "set_name", set_names, "set"))


def write_names(sets: DataFrame, folder: str) -> None:
    """Write the members that have a name to ``MEMBER_NAMES.csv``; set files hold members only, as solvers read them."""
    named = sets.filter(F.col("name").isNotNull()).select(
        F.col("set_name").alias("SET"), F.col("member").alias("VALUE"), F.col("name").alias("NAME"))
    named.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(f"{folder.rstrip('/')}/MEMBER_NAMES.csv")


def content_marks(rows: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Per value of ``by``: the number of rows and a checksum of their content that no order of rows changes.

    Two sums of 64-bit row hashes, missing values told apart from empty ones:
    a row that is gone, altered or there twice shows in both.
    """
    cells = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy(F.col(by).alias("name")).agg(F.count(F.lit(1)).alias("rows"), *sums)


def compare_files(parameters: DataFrame, sets: DataFrame, folder: str, tables: list[str], set_names: list[str]) -> DataFrame:
    """Read every file of a model back and compare it with the rows it was written from.

    Returns one row per file: name, kind, rows_written, rows_read and identical.
    """
    spark = parameters.sparkSession

    def compared(kind: str, names: list[str], written: DataFrame, read: list[DataFrame], by: str) -> DataFrame:
        columns = [c for c in written.columns if c != by]
        files = spark.createDataFrame([(n,) for n in names], "name string")
        a = content_marks(written, by, columns).withColumnsRenamed({"rows": "rows_written", "sum1": "w1", "sum2": "w2"})
        b = content_marks(reduce(DataFrame.unionByName, read), by, columns)
        same = F.col("rows_written").eqNullSafe(F.col("rows")) & F.col("w1").eqNullSafe(F.col("sum1")) & F.col("w2").eqNullSafe(F.col("sum2"))
        return files.join(a, "name", "left").join(b, "name", "left").select(
            "name", F.lit(kind).alias("kind"), *[F.coalesce(c, F.lit(0)).cast("long").alias(out) for c, out in (("rows_written", "rows_written"), ("rows", "rows_read"))],
            same.alias("identical"))

    index = file_columns(parameters)

    def table_rows(t: str) -> DataFrame:
        rows = read_parameter(spark, folder, t, index.get(t)).withColumn("table_name", F.lit(t))
        missing = {f.name: F.lit(None).cast(f.dataType) for f in parameters.schema if f.name not in rows.columns}
        return rows.withColumns(missing).select(*parameters.columns)

    results = []
    if tables:
        results.append(compared("parameter", tables, parameters, [table_rows(t) for t in tables], "table_name"))
    if set_names:
        results.append(compared("set", set_names, sets.select("set_name", "member"), [
            read_members(spark, folder, s).withColumn("set_name", F.lit(s)) for s in set_names], "set_name"))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame(
        [], "name string, kind string, rows_written long, rows_read long, identical boolean")


def base_model_tables(base_rows: DataFrame, base_members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current base model as long parameters and ordered sets."""
    params = current_base(base_rows).select(*BASE_KEY, "value")
    sets = ordered_members(base_members).select("set_name", "member", "position")
    return params, sets


def base_file_names(inputs: Inputs) -> tuple[list[str], list[str]]:
    """Names of the base model's tables and sets."""
    return (sorted(r[0] for r in inputs.base_rows.select("table_name").distinct().collect()),
            sorted(r[0] for r in inputs.base_members.select("set_name").distinct().collect()))


def write_model_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the current base model to a new folder; one row per file written."""
    inp = Inputs(spark, root)
    params, sets = base_model_tables(inp.base_rows, inp.base_members)
    return write_model(params, sets, folder or scratch_path(spark, "model"), *base_file_names(inp))


def model_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the current base model as files, read every file back and tell for each whether anything was lost or altered."""
    inp = Inputs(spark, root)
    folder, names = folder or scratch_path(spark, "model"), base_file_names(inp)
    params, sets = (store(df, name) for df, name in zip(base_model_tables(inp.base_rows, inp.base_members), ("parameters", "members")))
    write_model(params, sets, folder, *names)
    return compare_files(params, sets, folder, *names)


# ---------------------------------------------------------------- documents

def bundle_ratio_documents_from(base_rows: DataFrame, size: int = DOCUMENT_BUNDLE_SIZE) -> DataFrame:
    """Ratio rows packed into ordered documents of at most ``size`` items.

    Rows are numbered per table in key order by a range-partitioned
    numbering (no one-task window, no per-technology group in one task).
    """
    rows = ratio_edges(base_rows)
    order = ["fuel", "emission", "timeslice", "mode_of_operation", "year"]
    numbered = number_rows(rows, ["table_name"], ["region", "technology", *order], start=0, out="pos")
    item = F.struct(
        F.array(F.col("region"), F.col("technology"), F.col("fuel"),
                F.col("mode_of_operation").cast("string"), F.col("year").cast("string")).alias("c"),
        F.col("value").alias("v"),
    )
    bundles = numbered.withColumn("bundle", F.floor(F.col("pos") / size).cast("long")).groupBy("table_name", "bundle").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos"), item.alias("item")))).alias("_items"))
    return bundles.select(
        "table_name", "bundle", F.size("_items").cast("long").alias("item_count"),
        F.transform("_items", lambda x: x["item"]).alias("items"),
    )


def bundle_ratio_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write input and output ratios as ordered documents of at most 10,000 items."""
    return write_documents(bundle_ratio_documents_from(Inputs(spark, root).base_rows), folder or scratch_path(spark, "ratio-documents"))


def set_documents_from(base_members: DataFrame) -> DataFrame:
    """One document per set with its members in first-line order."""
    m = members(base_members)
    return m.groupBy("set_name").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "member"))).alias("_m")
    ).select("set_name", F.size("_m").cast("long").alias("member_count"), F.transform("_m", lambda x: x["member"]).alias("members"))


def set_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write one document per base set with its members in order."""
    return write_documents(set_documents_from(Inputs(spark, root).base_members), folder or scratch_path(spark, "set-documents"))


def write_documents(df: DataFrame, path: str) -> DataFrame:
    """Write documents as JSON lines, one document per row, and return the written documents."""
    df.write.mode("errorifexists").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
