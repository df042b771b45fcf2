"""Default date parameters for the named queries."""

from datetime import date

LOAD_DATE = date(2025, 12, 3)
ROLLBACK_CUTOFFS = (date(2025, 11, 11), date(2025, 11, 15))
RESTATEMENT_DATE = date(2025, 11, 15)
SCORING_START = date(2025, 9, 1)
FORECAST_START = date(2025, 10, 27)
