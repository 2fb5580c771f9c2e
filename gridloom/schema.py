"""Model table registry: the index columns of every model table, in file order.

A parameter file has its index columns, then VALUE; a set file has VALUE
only.  Column names here are the long-table names used throughout the
package; :data:`FILE_HEADER` gives the upper-case names written to files.
"""

from __future__ import annotations

R, T, F_, E, L, M, Y = "region", "technology", "fuel", "emission", "timeslice", "mode_of_operation", "year"
STORE, SEASON, DAY, BRACKET = "storage", "season", "daytype", "dailytimebracket"

# Index columns of each parameter table, in file order.
PARAMETER_INDEX: dict[str, tuple[str, ...]] = {
    "AvailabilityFactor": (R, T, Y),
    "CapacityFactor": (R, T, L, Y),
    "CapacityOfOneTechnologyUnit": (R, T, Y),
    "CapacityToActivityUnit": (R, T),
    "CapitalCost": (R, T, Y),
    "EmissionActivityRatio": (R, T, E, M, Y),
    "EmissionsPenalty": (R, E, Y),
    "FixedCost": (R, T, Y),
    "InputActivityRatio": (R, T, F_, M, Y),
    "OperationalLife": (R, T),
    "OutputActivityRatio": (R, T, F_, M, Y),
    "ResidualCapacity": (R, T, Y),
    "SpecifiedAnnualDemand": (R, F_, Y),
    "SpecifiedDemandProfile": (R, F_, L, Y),
    "TotalAnnualMaxCapacity": (R, T, Y),
    "TotalAnnualMaxCapacityInvestment": (R, T, Y),
    "TotalAnnualMinCapacity": (R, T, Y),
    "TotalAnnualMinCapacityInvestment": (R, T, Y),
    "TotalTechnologyAnnualActivityUpperLimit": (R, T, Y),
    "TotalTechnologyModelPeriodActivityLowerLimit": (R, T),
    "TotalTechnologyModelPeriodActivityUpperLimit": (R, T),
    "VariableCost": (R, T, M, Y),
    "AccumulatedAnnualDemand": (R, F_, Y),
    "AnnualEmissionLimit": (R, E, Y),
    "AnnualExogenousEmission": (R, E, Y),
    "ModelPeriodEmissionLimit": (R, E),
    "ModelPeriodExogenousEmission": (R, E),
    "DiscountRate": (R,),
    "ReserveMargin": (R, Y),
    "REMinProductionTarget": (R, Y),
    "YearSplit": (L, Y),
    "CapitalCostStorage": (R, STORE, Y),
    "Conversionld": (L, DAY),
    "Conversionlh": (L, BRACKET),
    "Conversionls": (L, SEASON),
    "DaySplit": (BRACKET, Y),
    "DaysInDayType": (SEASON, DAY, Y),
    "DepreciationMethod": (R,),
    "DiscountRateStorage": (R, STORE),
    "MinStorageCharge": (R, STORE, Y),
    "OperationalLifeStorage": (R, STORE),
    "RETagFuel": (R, F_, Y),
    "RETagTechnology": (R, T, Y),
    "ReserveMarginTagFuel": (R, F_, Y),
    "ReserveMarginTagTechnology": (R, T, Y),
    "ResidualStorageCapacity": (R, STORE, Y),
    "StorageLevelStart": (R, STORE),
    "StorageMaxChargeRate": (R, STORE),
    "StorageMaxDischargeRate": (R, STORE),
    "TechnologyFromStorage": (R, T, STORE, M),
    "TechnologyToStorage": (R, T, STORE, M),
    "TradeRoute": (R, F_, Y),
}

# Every index column a long model table carries (storage and day-part tables are kept as files of their own).
LONG_INDEX = (R, T, F_, E, L, M, Y)

FILE_HEADER = {
    R: "REGION", T: "TECHNOLOGY", F_: "FUEL", E: "EMISSION", L: "TIMESLICE",
    M: "MODE_OF_OPERATION", Y: "YEAR", "value": "VALUE",
    STORE: "STORAGE", SEASON: "SEASON", DAY: "DAYTYPE", BRACKET: "DAILYTIMEBRACKET",
}


def index_of(table: str) -> tuple[str, ...]:
    """Index columns of ``table``; an unknown table keeps every long index column."""
    return PARAMETER_INDEX.get(table, LONG_INDEX)
