"""Jobs over the national parameter deliveries and the crosswalk.

National deliveries are the largest input, and one country may hold a large
share of them.  Every job here therefore reduces the rows with a
map-side-combining aggregate (``groupBy``) at the finest grain it needs
before any join, and joins the much smaller result to the crosswalk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.codes import country_of, technology_code
from gridloom.operators.relational import (
    NATIONAL_KEY,
    flatten_crosswalk,
    latest,
    typed_national,
    with_latest,
)
from gridloom.settings import (
    DEMAND_KIND,
    HORIZON,
    KNOWN_PARAMETERS,
    MODE_PARAMETERS,
    NO_LIMIT,
    TECHNOLOGY_KINDS,
    YEARLESS_PARAMETERS,
)
from gridloom.session import scratch_path
from gridloom.sources.tables import Inputs

NATIONAL_COLUMNS = [
    "country", "param", "line_no", "submitted_at", "region", "technology", "fuel",
    "emission", "timeslice", "mode_of_operation", "year", "value",
]


# ---------------------------------------------------------------- validation

def validate_national(national_rows: DataFrame) -> DataFrame:
    """Typed national rows with the first failed check in ``problem`` (null if valid)."""
    rows = typed_national(national_rows)
    param = F.col("param")
    name_missing = F.when(param == "SpecifiedAnnualDemand", F.col("fuel").isNull()).otherwise(F.col("technology").isNull())
    problem = (
        F.when(~param.isin(list(KNOWN_PARAMETERS)) | param.isNull(), F.lit("unknown_param"))
        .when(name_missing, F.lit("missing_name"))
        .when(F.col("year").isNull() & ~param.isin(list(YEARLESS_PARAMETERS)), F.lit("bad_year"))
        .when(F.col("mode_of_operation").isNull() & param.isin(list(MODE_PARAMETERS)), F.lit("bad_mode"))
        .when(F.col("value").isNull(), F.lit("missing_value"))
    )
    return rows.select(*NATIONAL_COLUMNS, problem.alias("problem"))


def ingest_national_rows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every delivered line, typed, to the national table or to quarantine; return the written lines."""
    return write_ingested(validate_national(Inputs(spark, root).national_rows), folder or scratch_path(spark, "ingested")).drop("accepted")


def write_ingested(validated: DataFrame, folder: str) -> DataFrame:
    """Write valid lines to ``folder/accepted=true`` and failing ones to ``folder/accepted=false``.

    One pass writes both.  Lines of one country and parameter lie together, so
    that later jobs skip the files they don't need; adaptive execution splits
    those of a country with a large share of all lines over many tasks.
    Returns both tables' lines with their ``accepted`` mark.
    """
    spark = validated.sparkSession
    marked = validated.withColumn("accepted", F.col("problem").isNull())
    (marked.hint("rebalance", *map(F.col, ("accepted", "country", "param"))).write.mode("errorifexists").partitionBy("accepted").parquet(folder))
    return spark.read.schema(marked.schema).parquet(folder)


# ---------------------------------------------------------------- versions

VERSION_ORDER = ["submitted_at", "line_no"]
VERSION_PAYLOAD = ["value", "region"]


def current_national_rows_from(national_rows: DataFrame) -> DataFrame:
    """Latest version of every national key (latest stamp, then line, then value)."""
    cur = latest(typed_national(national_rows), NATIONAL_KEY, VERSION_ORDER, VERSION_PAYLOAD)
    return cur.select(*NATIONAL_KEY, "region", "line_no", "submitted_at", "value")


def current_national_rows_batch(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every national key, computed in one batch pass."""
    return current_national_rows_from(Inputs(spark, root).national_rows)


def superseded_national_rows_from(national_rows: DataFrame) -> DataFrame:
    """Delivered lines that lose to a later version of the same key; copies of the latest line don't."""
    version = [*VERSION_ORDER, *VERSION_PAYLOAD]
    lines = with_latest(typed_national(national_rows).select(*NATIONAL_KEY, *version), NATIONAL_KEY, VERSION_ORDER, VERSION_PAYLOAD)
    return lines.filter(F.struct(*version) != F.col("latest")).select(
        *NATIONAL_KEY, "submitted_at", "line_no", "value",
        F.col("latest.submitted_at").alias("winner_submitted_at"), F.col("latest.value").alias("winner_value"))


def superseded_national_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that a later version replaces, for review of revisions."""
    return superseded_national_rows_from(Inputs(spark, root).national_rows)


# ---------------------------------------------------------------- profiling

def national_coverage_from(national_rows: DataFrame, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Lines, deliveries, current keys, year range and quality counts per country and parameter."""
    typed = typed_national(national_rows)
    year = F.col("year")
    per_key = typed.groupBy("country", "param", *NATIONAL_KEY[2:]).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when((year < horizon[0]) | (year > horizon[1]), 1).otherwise(0)).alias("outside"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("nulls"),
    )
    summary = per_key.groupBy("country", "param").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("current_keys"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sum("outside").alias("outside_horizon"),
        F.sum("nulls").alias("null_values"),
    )
    deliveries = (
        national_rows.groupBy("country", "param", "submitted_at").agg(F.lit(1).alias("_"))
        .groupBy("country", "param").agg(F.count(F.lit(1)).alias("deliveries"))
    )
    return summary.join(deliveries, ["country", "param"]).select(
        "country", "param", F.col("lines").cast("long"), F.col("deliveries").cast("long"),
        F.col("current_keys").cast("long"), "min_year", "max_year",
        F.col("outside_horizon").cast("long"), F.col("null_values").cast("long"),
    )


def national_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Lines, deliveries, current keys, year range and quality counts per country and parameter."""
    return national_coverage_from(Inputs(spark, root).national_rows)


def national_value_quantiles_from(national_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivered values per country and parameter.

    ``percentile_approx`` keeps a mergeable sketch per group, so a country
    holding a large share of all rows is summarised map-side.
    """
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        national_rows.filter(F.col("value").isNotNull())
        .groupBy("country", "param")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("country", "param", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def national_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivered values per country and parameter."""
    return national_value_quantiles_from(Inputs(spark, root).national_rows)


def distinct_names_estimate_from(national_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct technology names per country (1% relative error)."""
    return (
        national_rows.filter(F.col("technology").isNotNull())
        .groupBy("country")
        .agg(
            F.approx_count_distinct("technology", rsd).alias("estimate"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select("country", F.greatest(F.lit(1), F.col("estimate")).cast("long").alias("estimate"), "lines")
    )


def distinct_names_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct technology names each country delivers."""
    return distinct_names_estimate_from(Inputs(spark, root).national_rows)


def national_year_gaps_from(national_rows: DataFrame, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Missing years inside each national series' own span, within the horizon."""
    years = (
        typed_national(national_rows)
        .filter(F.col("technology").isNotNull() & F.col("year").between(horizon[0], horizon[1]))
        .groupBy("country", "param", "technology", "year").agg(F.lit(1).alias("_"))
    )
    return (
        years.groupBy("country", "param", "technology")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("years_present"))
        .withColumn("missing", (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")).cast("long"))
    )


def national_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing years inside each national series, within the horizon."""
    return national_year_gaps_from(Inputs(spark, root).national_rows)


# ---------------------------------------------------------------- crosswalk

def flatten_crosswalk_query(spark: SparkSession, root: str) -> DataFrame:
    """One row per node, kind, shared code and national source name."""
    return flatten_crosswalk(Inputs(spark, root).crosswalk)


def shared_technology_codes_from(crosswalk: DataFrame) -> DataFrame:
    """The shared technology each technology-kind crosswalk entry stands for."""
    return (
        crosswalk.filter(F.col("kind").isin(list(TECHNOLOGY_KINDS)))
        .select("node", "kind", "code").distinct()
        .select("node", "kind", "code", country_of("node").alias("country"),
                technology_code("kind", "code", "node").alias("technology"))
    )


def shared_technology_codes(spark: SparkSession, root: str) -> DataFrame:
    """The shared technology code of every technology-kind crosswalk entry."""
    return shared_technology_codes_from(Inputs(spark, root).crosswalk)


def crosswalk_conflicts_from(crosswalk: DataFrame) -> DataFrame:
    """National names one node lists under more than one shared code."""
    flat = flatten_crosswalk(crosswalk)
    return (
        flat.groupBy("node", "source")
        .agg(F.count(F.lit(1)).alias("codes"),
             F.array_sort(F.collect_set(F.concat_ws(":", "kind", "code"))).alias("code_list"))
        .filter(F.col("codes") >= 2)
    )


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """National names one node lists under several shared codes (they count twice)."""
    return crosswalk_conflicts_from(Inputs(spark, root).crosswalk)


def _name_context(national_rows: DataFrame) -> DataFrame:
    """National name of each row (technology, or fuel for annual demands) and its context."""
    is_demand = F.col("param") == "SpecifiedAnnualDemand"
    return national_rows.select(
        "country", "param",
        F.when(is_demand, F.col("fuel")).otherwise(F.col("technology")).alias("name"),
        F.when(is_demand, F.lit("fuel")).otherwise(F.lit("technology")).alias("context"),
    ).filter(F.col("name").isNotNull())


def _dictionary_by_context(crosswalk: DataFrame) -> DataFrame:
    flat = flatten_crosswalk(crosswalk.filter(F.col("kind").isin([*TECHNOLOGY_KINDS, DEMAND_KIND])))
    return flat.select(
        "country", F.col("source").alias("name"),
        F.when(F.col("kind") == DEMAND_KIND, F.lit("fuel")).otherwise(F.lit("technology")).alias("context"),
    ).distinct()


def unmapped_national_names_from(national_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """National names no crosswalk list maps, with their line and parameter counts."""
    counts = _name_context(national_rows).groupBy("country", "name", "context", "param").agg(F.count(F.lit(1)).alias("lines"))
    dictionary = _dictionary_by_context(crosswalk)
    unmapped = counts.join(dictionary, ["country", "name", "context"], "left_anti")
    return unmapped.groupBy("country", "name").agg(
        F.sum("lines").cast("long").alias("lines"), F.countDistinct("param").alias("params"),
    )


def unmapped_national_names(spark: SparkSession, root: str) -> DataFrame:
    """National names no crosswalk list maps, with the lines they carry."""
    inp = Inputs(spark, root)
    return unmapped_national_names_from(inp.national_rows, inp.crosswalk)


def crosswalk_usage_from(crosswalk: DataFrame, national_rows: DataFrame) -> DataFrame:
    """Per crosswalk entry: names listed, names seen in national data, lines fed."""
    entries = crosswalk.select("node", "kind", "code").distinct()
    flat = flatten_crosswalk(crosswalk)
    tech_counts = national_rows.filter(F.col("technology").isNotNull()).groupBy(
        "country", F.col("technology").alias("name")).agg(F.count(F.lit(1)).alias("lines")).withColumn("context", F.lit("technology"))
    fuel_counts = national_rows.filter(F.col("fuel").isNotNull()).groupBy(
        "country", F.col("fuel").alias("name")).agg(F.count(F.lit(1)).alias("lines")).withColumn("context", F.lit("fuel"))
    counts = tech_counts.unionByName(fuel_counts)
    listed = flat.select(
        "node", "kind", "code", "country", F.col("source").alias("name"),
        F.when(F.col("kind") == DEMAND_KIND, F.lit("fuel")).otherwise(F.lit("technology")).alias("context"),
    )
    used = listed.join(counts, ["country", "name", "context"], "left")
    per_entry = used.groupBy("node", "kind", "code").agg(
        F.count(F.lit(1)).alias("names_listed"),
        F.count("lines").alias("names_used"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
    )
    return entries.join(per_entry, ["node", "kind", "code"], "left").select(
        "node", "kind", "code",
        F.coalesce("names_listed", F.lit(0)).cast("long").alias("names_listed"),
        F.coalesce("names_used", F.lit(0)).cast("long").alias("names_used"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def crosswalk_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per crosswalk entry: names listed, names seen in deliveries, lines fed."""
    inp = Inputs(spark, root)
    return crosswalk_usage_from(inp.crosswalk, inp.national_rows)


def national_to_shared_lineage_from(national_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Which national names and countries fed each shared technology and parameter."""
    counts = (
        national_rows.filter(F.col("technology").isNotNull() & (F.col("param") != "SpecifiedAnnualDemand"))
        .groupBy("country", "param", "technology").agg(F.count(F.lit(1)).alias("lines"))
    )
    flat = flatten_crosswalk(crosswalk.filter(F.col("kind").isin(list(TECHNOLOGY_KINDS))))
    dictionary = flat.select(
        "country", F.col("source").alias("source_name"),
        technology_code("kind", "code", "node").alias("shared"),
    ).distinct()
    mapped = counts.join(dictionary, (counts.country == dictionary.country) & (counts.technology == dictionary.source_name))
    return mapped.groupBy(
        F.col("shared").alias("technology"), "param", counts.country.alias("country"), "source_name",
    ).agg(F.sum("lines").cast("long").alias("lines"))


def national_to_shared_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Which national names and countries feed each shared technology, for audit."""
    inp = Inputs(spark, root)
    return national_to_shared_lineage_from(inp.national_rows, inp.crosswalk)


def scope_difference_from(crosswalk: DataFrame, spec_countries: DataFrame) -> DataFrame:
    """Countries in the crosswalk or the spec but not in both."""
    a = crosswalk.select(country_of("node").alias("country")).distinct().withColumn("in_crosswalk", F.lit(True))
    b = spec_countries.select("country").filter(F.col("country").isNotNull()).distinct().withColumn("in_spec", F.lit(True))
    both = a.join(b, "country", "full_outer")
    return both.filter(F.col("in_crosswalk").isNull() | F.col("in_spec").isNull()).select(
        "country", F.when(F.col("in_spec").isNull(), F.lit("crosswalk_only")).otherwise(F.lit("spec_only")).alias("side"),
    )


def scope_difference(spark: SparkSession, root: str) -> DataFrame:
    """Countries in the crosswalk or the spec but not in both."""
    inp = Inputs(spark, root)
    return scope_difference_from(inp.crosswalk, inp.spec_countries)


def complete_national_series_from(national_rows: DataFrame, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Every national series with the missing years between two delivered ones filled in, within the horizon.

    Filled years lie on the straight line between their neighbours; next to a
    single "no limit" value the earlier neighbour's value goes on.  A series has
    one point a year, so the window over it stays small.
    """
    points = current_national_rows_from(national_rows).filter(F.col("year").isNotNull() & F.col("value").isNotNull())
    series = Window.partitionBy(*[c for c in NATIONAL_KEY if c != "year"]).orderBy("year")
    spans = points.select(
        *NATIONAL_KEY, "value", F.lead("year").over(series).alias("next_year"), F.lead("value").over(series).alias("next_value"))
    first = F.greatest("year", F.lit(horizon[0]))
    last = F.least(F.coalesce(F.col("next_year") - 1, F.col("year")), F.lit(horizon[1]))
    years = spans.filter(first <= last).withColumn("at", F.explode(F.sequence(first, last)))
    line = F.col("value") + (F.col("next_value") - F.col("value")) * (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    one_unlimited = (F.col("value") == NO_LIMIT) != (F.col("next_value") == NO_LIMIT)
    filled = F.col("at") != F.col("year")
    return years.select(
        *[F.col("at").alias("year") if c == "year" else c for c in NATIONAL_KEY],
        F.when(filled & ~one_unlimited, line).otherwise(F.col("value")).alias("value"), filled.alias("filled"))


def complete_national_series(spark: SparkSession, root: str) -> DataFrame:
    """National series without gaps, so that harmonised values don't fall back to the base model between deliveries."""
    return complete_national_series_from(Inputs(spark, root).national_rows)
