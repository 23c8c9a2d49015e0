from collections import defaultdict

from scrimlake.analytics.sketches import approx_champion_players
from tests.support import read_input_rows, tuples


def test_approx_distinct_counts_are_within_tolerance(spark, input_dir):
    players = defaultdict(set)
    games = defaultdict(set)
    for row in read_input_rows(input_dir, "raw_game_players"):
        for period in ("all", str(row["scraped_at"].year)) if row["champion"] else ():
            players[row["champion"], period] |= {row["player_name"]} - {None}
            games[row["champion"], period].add(row["game_url"])

    estimates = tuples(approx_champion_players(spark, input_dir))
    assert [estimate[:2] for estimate in estimates] == sorted(games)
    for champion, period, *approx_counts in estimates:
        for approx_count, distinct_values in zip(
            approx_counts, (players[champion, period], games[champion, period])
        ):
            assert abs(approx_count - len(distinct_values)) <= 0.05 * len(
                distinct_values
            )
