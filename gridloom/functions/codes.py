"""Column expressions that build and split model codes.

All are plain Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_space(text) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def parse_int(text) -> Column:
    """Integer from numeric text, truncated toward zero ('2031.0' -> 2031).

    Text that is not a number, or does not fit an int, becomes null.
    """
    return _c(text).try_cast("double").try_cast("int")


def country_of(node) -> Column:
    """Country of a node: its first three characters."""
    return F.substring(_c(node), 1, 3)


def electric_suffix(code) -> Column:
    """'02' when a code names electricity (ends in ELC), else ''."""
    return F.when(_c(code).endswith(F.lit("ELC")), F.lit("02")).otherwise(F.lit(""))


def technology_code(kind, code, node) -> Column:
    """Shared technology a crosswalk entry stands for.

    PowerPlants -> PWR{code}{node}01, SupplyTechs -> SUP{code}{node},
    FinalTechs -> DEM{code}{node}, plus 02 for electricity codes.
    Other kinds give null.
    """
    kind, code, node = _c(kind), _c(code), _c(node)
    return (
        F.when(kind == "PowerPlants", F.concat(F.lit("PWR"), code, node, F.lit("01")))
        .when(kind == "SupplyTechs", F.concat(F.lit("SUP"), code, node))
        .when(kind == "FinalTechs", F.concat(F.lit("DEM"), code, node, electric_suffix(code)))
    )


def demand_fuel_code(code, node) -> Column:
    """Shared demand fuel: {code}{node}, plus 02 for electricity codes."""
    return F.concat(_c(code), _c(node), electric_suffix(code))


def plant_fuel(plant) -> Column:
    """Fuel of a power plant code: characters 4 to 6 (PWRNGSCC -> NGS)."""
    return F.substring(_c(plant), 4, 3)


def cluster_code(region, cluster_id) -> Column:
    """Agricultural land technology of a cluster: LNDAGR{region}C{id:02}.

    The id is zero-padded to at least two digits and never cut.
    """
    digits = _c(cluster_id).cast("string")
    return F.concat(
        F.lit("LNDAGR"), _c(region), F.lit("C"),
        F.lpad(digits, F.greatest(F.lit(2), F.length(digits)), "0"),
    )


def crop_parts(label) -> dict[str, Column]:
    """Split '<crop> <irrigation> <intensity>' into its parts and combo code.

    The crop is every word but the last two; the combo is the crop followed
    by the intensity initial and the irrigation initial ('MZE Rain-fed Low'
    gives MZELR).
    """
    words = F.split(_c(label), " ")
    n = F.size(words)
    crop = F.array_join(F.slice(words, F.lit(1), F.greatest(n - 2, F.lit(0))), " ")
    irrigation = F.try_element_at(words, F.lit(-2))
    intensity = F.try_element_at(words, F.lit(-1))
    combo = F.concat(crop, F.substring(intensity, 1, 1), F.substring(irrigation, 1, 1))
    return {"crop": crop, "irrigation": irrigation, "intensity": intensity, "combo": combo}
