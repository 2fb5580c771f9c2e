"""Model-wide constants shared by every job.

These are the defaults of the shipped configuration; every job also takes
them as keyword arguments so another study can change them.
"""

# First and last model year of the study horizon (inclusive).
HORIZON = (2022, 2050)

# Model timeslices: two seasons times four dayparts, season first.
SEASONS = ("S1", "S2")
DAYPARTS = ("D1", "D2", "D3", "D4")
MODEL_TIMESLICES = tuple(s + d for s in SEASONS for d in DAYPARTS)

# The single model region every generated or harmonised row is written to.
GLOBAL_REGION = "GLOBAL"

# Emission every national species is reported as after harmonisation.
HARMONISED_EMISSION = "CO2"

# Emissions configured in the structure spec.
CONFIGURED_EMISSIONS = ("CO2",)

# Capacity-to-activity unit of power technologies (GW to PJ per year).
POWER_UNIT_CONSTANT = 31.536

# Delivered in place of a ceiling or limit that isn't there.
NO_LIMIT = 999999.0

# Electricity use per unit of pumped groundwater in the water network.
GROUNDWATER_PUMPING_ELECTRICITY = 0.0173

# Largest number of coordinate-value items in one ratio document.
DOCUMENT_BUNDLE_SIZE = 10000

# National parameter files the harmoniser understands.
KNOWN_PARAMETERS = (
    "CapacityFactor",
    "CapacityToActivityUnit",
    "CapitalCost",
    "FixedCost",
    "VariableCost",
    "EmissionActivityRatio",
    "ResidualCapacity",
    "OperationalLife",
    "TotalAnnualMaxCapacity",
    "SpecifiedAnnualDemand",
    "AvailabilityFactor",
    "TotalTechnologyAnnualActivityUpperLimit",
)

# Parameters indexed without a year.
YEARLESS_PARAMETERS = ("CapacityToActivityUnit", "OperationalLife")

# Parameters indexed by a mode of operation.
MODE_PARAMETERS = ("VariableCost", "EmissionActivityRatio")

# Crosswalk kinds that name technologies, and the one that names demand fuels.
TECHNOLOGY_KINDS = ("PowerPlants", "SupplyTechs", "FinalTechs")
DEMAND_KIND = "SpecifiedDemand"
