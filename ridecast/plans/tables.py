"""Table schemas and category code mappings for the rental-demand jobs."""

from __future__ import annotations

from ridecast.sources.tables import Table

# Labels for the season and weather codes. Heavy rain is so rare that most models merge it with light rain.
SEASONS = {1: "Spring", 2: "Summer", 3: "Fall", 4: "Winter"}
WEATHER = {1: "Sunny", 2: "Cloudy", 3: "Light Rain", 4: "Heavy Rain"}
MERGED_WEATHER = {1: "Sunny", 2: "Cloudy", 3: "Rainy", 4: "Rainy"}

# DDL schemas for scoring (unlabelled) and training (labelled) CSV records.
SCORING_FIELDS = (
    "datetime timestamp_ntz, season int, holiday int, workingday int, weather int, "
    "temp double, atemp double, humidity double, windspeed double"
)
TRAINING_FIELDS = f"{SCORING_FIELDS}, casual bigint, registered bigint, count bigint"

# The two rental types that sum to ``count``.
COMPONENTS = ("casual", "registered")

# Natural key of a record. It is not unique in the source tables, because records can be re-sent.
STATION_HOUR = ("station_id", "datetime")

_ID_FIELDS = "row_id bigint, area_id bigint, station_id bigint"
_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"

RENTAL_HOURS = Table("rental_hours", f"{_ID_FIELDS}, {TRAINING_FIELDS}")
SCORING_HOURS = Table("scoring_hours", f"{_ID_FIELDS}, {SCORING_FIELDS}")
RENTAL_LINES = Table("rental_lines", _LINE_SCHEMA)
SCORING_LINES = Table("scoring_lines", _LINE_SCHEMA)
CANDIDATE_PREDICTIONS = Table(
    "candidate_predictions",
    "row_id bigint, candidate_id bigint, fold int, prediction double",
)
CANDIDATES = Table(
    "candidates",
    "candidate_id bigint, family string, penalty double, mixture double, "
    "mtry int, min_n int, trees int, hidden_units int, remark string",
)
