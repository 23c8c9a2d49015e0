"""Parse series scores ('2 - 1') and KDA strings ('3/1/7')."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrimlake.functions.expressions import let, named_struct
from scrimlake.functions.values import integer


def _split_integers(text: Column | str, separator: str) -> Column:
    """Split a string into an array of integers; return null if any token is not an integer."""
    parsed_tokens = F.transform(F.split(text, separator), lambda token: integer(token))
    return let(
        parsed_tokens,
        lambda values: F.when(
            F.forall(values, lambda value: value.isNotNull()), values
        ),
    )


def parse_team_scores(score: Column | str) -> Column:
    """Parse a score into a (team1_score, team2_score) struct. A missing value is 0; if either is invalid, both are 0."""

    def parse_games_won(index: int) -> Column:
        token = F.get(F.split(score, "-"), index)
        return F.when(token.rlike(r"(?U)\S"), integer(token)).otherwise(0)

    def default_if_invalid(scores: Column) -> Column:
        is_valid = scores.team1_score.isNotNull() & scores.team2_score.isNotNull()
        return F.when(is_valid, scores).otherwise(
            named_struct(team1_score=F.lit(0), team2_score=F.lit(0))
        )

    return let(
        named_struct(team1_score=parse_games_won(0), team2_score=parse_games_won(1)),
        default_if_invalid,
    )


def best_of(score: Column) -> Column:
    """Infer the series length from a final score, e.g. '2 - 1' implies a best of 3."""
    wins_needed = F.array_max(_split_integers(score, "-")).cast("bigint")
    return F.when(score.contains("-"), (2 * wins_needed - 1).try_cast("int"))


def count_games_played(score: Column | str) -> Column:
    """Count the games played from a score; an unparseable score, such as a forfeit, counts as one game."""
    total_games = F.aggregate(
        _split_integers(score, "-"),
        F.lit(0).cast("bigint"),
        lambda acc, wins: acc + wins,
    )
    return F.coalesce(total_games, F.lit(1))


def parse_kda(text: Column | str) -> Column:
    """Parse 'k/d/a' into a (kills, deaths, assists) struct; all fields are 0 for invalid input."""

    def to_kda_struct(values: Column) -> Column:
        kills, deaths, assists = (
            F.when(F.size(values) == 3, F.get(values, i)).otherwise(0) for i in range(3)
        )
        return named_struct(kills=kills, deaths=deaths, assists=assists)

    return let(_split_integers(text, "/"), to_kda_struct)
