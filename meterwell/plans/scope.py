"""Constants that define the scope of the analysis."""

from datetime import date

FIRST_DAY = date(2010, 1, 1)
LAST_DAY = date(2020, 12, 31)

# Household (HH) and business (GZ, KZ) object types; all other types are out of scope.
OBJECT_TYPES = ("HHB", "HHO", "GZB", "KZB", "KZO")

# Region assigned to objects whose postcode was masked as 0 for privacy.
ANONYMISED_REGION = "Undetermined"

# Scenario whose indicators contain the historical values, followed by the base projection.
BASE_SCENARIO = 0
