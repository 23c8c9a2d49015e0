"""Gapless surrogate keys for player names, for systems that expect a database sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.text import is_non_empty
from scrimlake.operators.joins import lookup
from scrimlake.operators.merge import extend
from scrimlake.operators.ordering import POSITION, with_position
from scrimlake.registry import job
from scrimlake.sources.inputs import read_input
from scrimlake.sources.store import Store, open_store

PLAYER_KEYS = "player_keys"


def add_player_keys(store: Store, lines: DataFrame) -> None:
    """Assign keys to new player names in arrival order, continuing from the maximum stored key, and commit."""
    first_record_id = F.min("record_id").alias("first_record_id")
    names = (
        lines.filter(is_non_empty("player_name"))
        .groupBy("player_name")
        .agg(first_record_id)
    )
    max_key = 0
    if store.has(PLAYER_KEYS):
        stored_keys = store.read(PLAYER_KEYS)
        names = lookup(
            names, stored_keys.select("player_name"), "player_name", "left_anti"
        )
        max_key = stored_keys.agg(F.max("serial_key")).first()[0] or 0
    new_keys = with_position(names, ["first_record_id"]).withColumn(
        "serial_key", F.col(POSITION) + max_key + 1
    )
    extend(
        store,
        PLAYER_KEYS,
        new_keys.select("player_name", "serial_key", "first_record_id"),
    )
    store.commit()


@job
def serial_player_keys(
    spark: SparkSession, input_dir: str, warehouse: str | None = None, loads: int = 2
) -> DataFrame:
    """Assign a stable serial key to every archived player name.

    The archive is processed in `loads` consecutive record ID ranges, each committed separately,
    so an interrupted backfill keeps the keys assigned so far.
    """
    lines = read_input(spark, input_dir, "raw_game_players")
    min_id, max_id = (
        bound or 0
        for bound in lines.agg(F.min("record_id"), F.max("record_id")).first()
    )
    boundaries = [min_id + (max_id - min_id + 1) * i // loads for i in range(loads + 1)]
    store = open_store(spark, warehouse)
    for start, stop in zip(boundaries, boundaries[1:]):
        add_player_keys(
            store, lines.filter(F.col("record_id").between(start, stop - 1))
        )
    return store.read(PLAYER_KEYS)
