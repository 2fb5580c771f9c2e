"""Suggest crosswalk entries for national names no list maps.

National teams name plants like ``PP_COA_ST`` or ``PPIBIOKSNC``: the shared
fuel or sector code is usually somewhere in the name.  The job learns, per
country, which name tokens go with which (kind, code) from the names the
country already lists, and scores every unmapped name against them.

Tokens are the name's words (split on non-alphanumerics) and its character
3-grams, taken over the whole name, upper-cased.  A token's weight is its
inverse document frequency among the listed names, so tokens every name
shares (``PP``) count little; whole words count twice a 3-gram.  The score
of a candidate (kind, code) is the sum over the name's tokens of weight x
share of the token's listed names that carry that code, learned from the
country's own lists and, at half weight, from all countries' lists (the
codes are a shared vocabulary).  Demand fuels are named apart from
technologies: each name learns only from names of its own sort.  All of it is joins and aggregates over distinct
names; national rows are reduced to one row per (country, name) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.relational import flatten_crosswalk
from gridloom.settings import DEMAND_KIND, TECHNOLOGY_KINDS
from gridloom.sources.tables import Inputs


def name_tokens(df: DataFrame, name: str = "name") -> DataFrame:
    """Distinct (…, token) rows: words and character 3-grams of the upper-cased name."""
    clean = F.upper(F.trim(F.col(name)))
    words = F.filter(F.split(clean, "[^A-Z0-9]+"), lambda w: F.length(w) > 0)
    compact = F.regexp_replace(clean, "[^A-Z0-9]", "")
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(compact) - 2, F.lit(1))),
        lambda i: F.concat(F.lit("#"), F.substring(compact, i, 3)),
    )
    return df.withColumn("token", F.explode(F.array_distinct(F.concat(words, grams)))).filter(F.length("token") > 1)


def crosswalk_code_suggestions_from(national_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Best (kind, code) for every unmapped national technology or demand fuel name of a country.

    A name used for both gets one row for each.  Columns: country, name, kind, code, score, lines (national rows carrying
    the name), support (listed names sharing a token with it and carrying
    the suggested code).
    """
    listed = (
        flatten_crosswalk(crosswalk.filter(F.col("kind").isin([*TECHNOLOGY_KINDS, DEMAND_KIND])))
        .select("country", F.col("source").alias("name"), (F.col("kind") == DEMAND_KIND).alias("demand"), "kind", "code").distinct()
    )
    demand = F.col("param") == "SpecifiedAnnualDemand"
    names = (
        national_rows.select("country", F.when(demand, F.col("fuel")).otherwise(F.col("technology")).alias("name"), demand.alias("demand"))
        .filter(F.col("name").isNotNull() & F.col("demand").isNotNull()).groupBy("country", "name", "demand").agg(F.count(F.lit(1)).alias("lines"))
    )
    unmapped = names.join(listed.select("country", "name", "demand").distinct(), ["country", "name", "demand"], "left_anti")

    # Codes are a shared vocabulary, so token statistics are learned per
    # country and, at half weight, over all countries (scope '*').
    scoped = listed.withColumn("scope", F.explode(F.array(F.col("country"), F.lit("*"))))
    listed_tokens = name_tokens(scoped)
    n_listed = scoped.select("scope", "demand", "name", "country").distinct().groupBy("scope", "demand").agg(F.count(F.lit(1)).alias("n_names"))
    token_df = listed_tokens.select("scope", "demand", "country", "name", "token").distinct().groupBy("scope", "demand", "token").agg(
        F.count(F.lit(1)).alias("df"))
    token_code = listed_tokens.select("scope", "demand", "country", "name", "token", "kind", "code").distinct().groupBy(
        "scope", "demand", "token", "kind", "code").agg(F.count(F.lit(1)).alias("n_tc"))
    scope_weight = F.when(F.col("scope") == "*", F.lit(0.5)).otherwise(F.lit(1.0))
    word_weight = F.when(F.col("token").startswith("#"), F.lit(1.0)).otherwise(F.lit(2.0))
    stats = (
        token_code.join(token_df, ["scope", "demand", "token"]).join(n_listed, ["scope", "demand"])
        .withColumn("idf", F.log(F.col("n_names") / F.col("df")) + F.lit(1e-3))
        .select("scope", "demand", "token", "kind", "code", "n_tc",
                (scope_weight * word_weight * F.col("idf") * F.col("n_tc") / F.col("df")).alias("w"))
    )
    probe = name_tokens(unmapped.select("country", "name", "demand")).withColumn(
        "scope", F.explode(F.array(F.col("country"), F.lit("*"))))
    scored = (
        probe.join(stats, ["scope", "demand", "token"])
        .groupBy("country", "name", "demand", "kind", "code")
        .agg(F.sum("w").alias("score"), F.sum(F.when(F.col("scope") != "*", F.col("n_tc")).otherwise(0)).alias("support"))
    )
    best = scored.groupBy("country", "name", "demand").agg(
        F.max(F.struct("score", "support", F.col("kind"), F.col("code"))).alias("_b"))
    return best.join(unmapped, ["country", "name", "demand"]).select(
        "country", "name", F.col("_b.kind").alias("kind"), F.col("_b.code").alias("code"),
        F.col("_b.score").alias("score"), "lines", F.col("_b.support").cast("long").alias("support"),
    )


def crosswalk_code_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A suggested shared kind and code for every unmapped national technology or demand fuel name."""
    inp = Inputs(spark, root)
    return crosswalk_code_suggestions_from(inp.national_rows, inp.crosswalk)
