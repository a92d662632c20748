"""Default parameters of the comparison. Every job takes these as overridable arguments."""

from __future__ import annotations

# Supply statistics: element and item codes of the two measures the jobs use.
SUPPLY_ELEMENT = 664  # food supply, kcal per person per day
SUPPLY_ITEM = 2901  # grand total over all foods
POPULATION_ELEMENT = 511  # total population, thousands of persons
POPULATION_ITEM = 2501  # population item

# A year needs this many complete country rows before it can be the baseline year.
MIN_COVERAGE = 100

# Days above this multiple of the world average are classed as globally unsustainable.
CLASS_FACTOR = 1.25

# Sustainability classes, in the order they are tested.
CLASS_UNKNOWN = "unknown"
CLASS_UNSUSTAINABLE = "globally_unsustainable"
CLASS_ABOVE = "above_world_avg"
CLASS_WITHIN = "within_world_avg"
CLASS_LABELS = [CLASS_UNKNOWN, CLASS_UNSUSTAINABLE, CLASS_ABOVE, CLASS_WITHIN]

# Daily activity is kept in local days of this zone.
LOCAL_TZ = "Europe/Copenhagen"

# The scheduled load re-reads this many full days before today.
LOOKBACK_DAYS = 3

# Data source ids name their metric by the first of these substrings they contain
# (case-sensitive, tried in this order); the second value is the metric's name.
METRIC_SUBSTRINGS = [
    ("calories", "calories"),
    ("step_count", "steps"),
    ("distance", "distance"),
    ("active_minutes", "active_minutes"),
]

# Metric name -> daily column, and whether the metric is a whole-number count.
METRIC_COLUMN = {
    "calories": ("calories_burned_kcal", False),
    "steps": ("steps", True),
    "distance": ("distance_meters", False),
    "active_minutes": ("active_zone_minutes", True),
}

# Landed supply CSV chunks: file names must match this pattern as a whole.
SUPPLY_CSV_PATTERN = r".*fbs_chunk.*\.csv"
