"""Cast, union and profile team-game exports with different schema versions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gameform.functions.dates import parse_date
from gameform.functions.numbers import array, finite_or_null, parse_number
from gameform.operators.frames import aggregate, union_tagged
from gameform.schema import PITCHING_SUFFIX

# Any other column in a team-game table is treated as a statistic.
ID_COLUMNS = {
    "source": "string",
    "row_id": "bigint",
    "team": "string",
    "side": "string",
    "game_id": "bigint",
    "game_date": "date",
    "sp_id": "bigint",
    "loaded_at": "timestamp",
}


def get_stat_columns(rows: DataFrame) -> list[str]:
    """Return the names of the statistic columns in schema order."""
    return [column for column in rows.columns if column not in ID_COLUMNS]


def classify_stat(stat: str, anywhere: bool = False) -> str:
    """Return 'pitching' if the name ends with the pitching suffix, otherwise 'batting'.

    If `anywhere` is true, the suffix may appear at any position in the name.
    """
    is_pitching = (
        PITCHING_SUFFIX in stat if anywhere else stat.endswith(PITCHING_SUFFIX)
    )
    return "pitching" if is_pitching else "batting"


def typed(rows: DataFrame) -> DataFrame:
    """Cast IDs and dates to their types and statistics to double; invalid values become null."""
    return rows.selectExpr(*_cast_exprs(rows))


def cast_with_error_counts(rows: DataFrame) -> DataFrame:
    """Cast as `typed` does and add `bad_values`, the number of unparseable statistics per row."""
    non_null_count = _non_null_count_expr(get_stat_columns(rows))
    parsed_df = rows.selectExpr(*_cast_exprs(rows), f"{non_null_count} AS _given")
    return parsed_df.selectExpr(
        *rows.columns, f"_given - {non_null_count} AS bad_values"
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Cast the sources and union them by column name, tagging each row with its `source`."""
    return union_tagged({name: typed(df) for name, df in sources.items()}, "source")


def profile_stats(rows: DataFrame) -> DataFrame:
    """Profile each statistic per team: its family under both naming rules, coverage and mean."""
    stats = get_stat_columns(rows)
    profile_exprs = (
        f"struct('{stat}' AS stat, '{classify_stat(stat, anywhere=True)}' AS family, "
        f"'{classify_stat(stat)}' AS suffix_family, count({stat}) AS present, sum({stat}) AS total)"
        for stat in stats
    )
    cleaned_df = rows.selectExpr(
        "team", *(f"{finite_or_null(stat)} AS {stat}" for stat in stats)
    )
    return (
        aggregate(
            cleaned_df, ["team"], "count(*) AS n", f"{array(profile_exprs)} AS figures"
        )
        .selectExpr("team", "n", "inline(figures)")
        .selectExpr(
            "team",
            "stat",
            "family",
            "suffix_family",
            "present",
            "n - present AS missing",
            "try_divide(total, present) AS mean",
        )
    )


def _cast_exprs(rows: DataFrame) -> list[str]:
    def cast_expr(column: str, dtype: str) -> str:
        if column == "game_date" and dtype == "string":
            return parse_date(column)
        if column in ID_COLUMNS:
            return f"try_cast({column} AS {ID_COLUMNS[column]})"
        return parse_number(column) if dtype == "string" else f"double({column})"

    return [f"{cast_expr(column, dtype)} AS {column}" for column, dtype in rows.dtypes]


def _non_null_count_expr(columns: Sequence[str]) -> str:
    return f"({' + '.join(f'int({column} IS NOT NULL)' for column in columns)})"
