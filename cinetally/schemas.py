"""Column names and schemas shared by readers, tables and operators."""

VOTE_COLUMNS = ("user_id", "movie_id", "rating", "ts")
VOTE_SCHEMA = "user_id string, movie_id string, rating double, ts bigint"
DAILY_VOTE_SCHEMA = f"{VOTE_SCHEMA}, day_label string"

# Deduplication key: one vote per user and movie. user_id comes first because its higher
# cardinality makes sorting on the key cheaper.
VOTE_KEY = ["user_id", "movie_id"]

AVERAGE_COLUMNS = ("avg_movie_rating", "number_of_votes")
AVERAGES_SCHEMA = "movie_id string, avg_movie_rating double, number_of_votes bigint"
HISTOGRAM_SCHEMA = "movie_id string, rating double, votes bigint"

# Element schemas for the JSON arrays in the credit and film files.
CAST_FIELDS = {
    "order": "int",
    "cast_id": "int",
    "id": "int",
    "gender": "int",
    "name": "string",
    "character": "string",
    "credit_id": "string",
}
CREW_FIELDS = {"id": "int", "job": "string"}
NAMED_FIELDS = {"name": "string"}
