"""Recommend champions based on the champion pools of similar players."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.functions.text import is_non_empty
from scrimlake.models.training import HOLDOUT_START_DATE, publish_score
from scrimlake.operators.joins import lookup, disable_broadcast
from scrimlake.registry import job
from scrimlake.sources.scratch import materialize
from scrimlake.sources.store import open_store
from scrimlake.staging.views import Staging
from scrimlake.warehouse.facts import build_line_facts

SUGGESTIONS = "champion_suggestions"

# Sentinel key for the peer group containing all players; it cannot collide with a champion name.
_GLOBAL_PEER_GROUP = ""


def suggest_champions(history: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unplayed champions per player, given a (player_name, champion, games) DataFrame.

    A peer group consists of players with the same most played champion. Champions are ranked by
    how many peers play them, falling back to global popularity to fill any remaining slots.
    Array sizes are bounded by the number of champions.
    """
    champions_by_games = F.sort_array(
        F.collect_list(F.struct(-F.col("games"), "champion"))
    ).champion
    memberships = (
        history.groupBy("player_name")
        .agg(champions_by_games.alias("pool"))
        .select(
            "*",
            F.posexplode(F.array(F.get("pool", 0), F.lit(_GLOBAL_PEER_GROUP))).alias(
                "preference", "peers"
            ),
        )
    )
    rankings = (
        memberships.select("peers", F.explode("pool").alias("champion"))
        .groupBy("peers", "champion")
        .count()
        .groupBy("peers")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(-F.col("count"), "champion"))
            ).champion.alias("ranking")
        )
    )
    unplayed = F.slice(F.array_except("ranking", "pool"), 1, count).alias("unplayed")
    candidates = F.flatten(
        F.sort_array(F.collect_list(F.struct("preference", unplayed))).unplayed
    )
    return (
        lookup(memberships, rankings, "peers", "inner")
        .groupBy("player_name")
        .agg(F.slice(F.array_distinct(candidates), 1, count).alias("best"))
        .select("player_name", F.posexplode("best").alias("index", "champion"))
        .select("player_name", (F.col("index") + 1).alias("suggestion_no"), "champion")
    )


def _compute_hit_rate(play_counts: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Compute the hit rate among players who later tried a new champion, excluding cold-start players and champions."""
    history = play_counts.filter(F.col("games") > 0)
    new_picks = play_counts.filter(F.col("games") == 0)
    for join_key in ("player_name", "champion"):
        new_picks = lookup(
            new_picks, history.select(join_key).distinct(), join_key, "left_semi"
        )
    player_hits = (
        new_picks.join(
            disable_broadcast(suggestions), ["player_name", "champion"], "left"
        )
        .groupBy("player_name")
        .agg((F.count("suggestion_no") > 0).cast("double").alias("is_hit"))
    )
    return player_hits.agg(
        *alias_columns(judged_players=F.count("*"), hit_share=F.avg("is_hit"))
    )


@job
def champion_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    hold_out_from: date = HOLDOUT_START_DATE,
    count: int = 5,
) -> DataFrame:
    """Recommend unplayed champions to each player, and save the hit rate on the holdout set.

    Only games before `hold_out_from` are used for training. See `suggest_champions` for the ranking logic.
    """
    play_counts = materialize(
        build_line_facts(
            Staging(spark, data_dir),
            "player_name",
            "champion",
            "match_date",
            in_order=True,
        )
        .filter(is_non_empty("champion") & F.col("match_date").isNotNull())
        .groupBy("player_name", "champion")
        .agg(F.count_if(F.col("match_date") < hold_out_from).alias("games"))
    )
    store = open_store(spark, warehouse)
    store.write(
        SUGGESTIONS, suggest_champions(play_counts.filter(F.col("games") > 0), count)
    )
    publish_score(
        store, SUGGESTIONS, _compute_hit_rate(play_counts, store.read(SUGGESTIONS))
    )
    return store.read(SUGGESTIONS)
