"""Transformations of club records, which contain a struct of trophy counts and an array of players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    when,
    zeroifnull,
)

from tallymill.operators.lists import require_array_fits
from tallymill.operators.nested import flatten, explode_with_position


def flatten_clubs(clubs: DataFrame) -> DataFrame:
    """Flatten each club's trophies into columns and add the trophy total and player count.

    Null trophy counts are ignored, and the total is null only if all of them are null.
    """
    competitions = clubs.schema["trophies_won"].dataType.names
    total = sum(zeroifnull(col(name).cast("bigint")) for name in competitions)
    return flatten(clubs, "trophies_won").select(
        "clubs_name",
        *competitions,
        when(coalesce(*competitions).isNotNull(), total).alias("total_trophies"),
        array_size("players_famous").alias("player_count"),
        "position_this_season",
    )


def explode_players(clubs: DataFrame) -> DataFrame:
    """Explode each club's player array into one row per element, with its position in the array."""
    club_players = clubs.select("clubs_name", "position_this_season", "players_famous")
    return explode_with_position(
        club_players, "players_famous", position="player_no", element="player"
    )


def aggregate_clubs_by_player(clubs: DataFrame) -> DataFrame:
    """Return each player's mention count, the clubs that list them and the best position of those clubs."""
    player_clubs = (
        explode_players(clubs)
        .filter(col("player").isNotNull())
        .groupBy("player", "clubs_name")
        .agg(
            count("*").alias("mentions"),
            F.min("position_this_season").alias("position"),
        )
    )
    player_clubs = require_array_fits(
        player_clubs, ["player"], "clubs_name", as_rows="clubs_players"
    )
    return player_clubs.groupBy("player").agg(
        F.sum("mentions").alias("mentions"),
        sort_array(collect_list("clubs_name")).alias("club_names"),
        F.min("position").alias("best_position"),
    )
