"""Diagnostics for forecast assumptions: sources, window size, features, scaling and exponent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gameform.functions.numbers import TOLERANCE, array
from gameform.functions.win_rate import win_rate
from gameform.models.registry import Model
from gameform.models.scoring import prediction, predict_with_ablation
from gameform.operators.form import is_complete, packed, with_prior_forms
from gameform.operators.frames import aggregate
from gameform.operators.history import History, TeamSubset
from gameform.operators.joins import skew_join
from gameform.plans.documents import prevent_broadcast
from gameform.plans.features import label_expr
from gameform.plans.training_data import TrainingData
from gameform.schema import FAMILIES, GAME_KEY, STATS
from gameform.sources.scratch import materialize


def summarize_source_mismatches(
    stored_df: DataFrame, fetched_df: DataFrame
) -> DataFrame:
    """Summarize how often and by how much two team-game sources differ on each statistic."""
    parsed_df = prevent_broadcast(
        fetched_df.selectExpr(*GAME_KEY, f"{packed(STATS)} AS fetched")
    )
    diffs_df = (
        stored_df.selectExpr(*GAME_KEY, f"{packed(STATS)} AS stored")
        .join(parsed_df, list(GAME_KEY))
        .selectExpr("stored", "posexplode(fetched) AS (place, value)")
        .selectExpr("place", "nanvl(value - stored[place], NULL) AS gap")
    )
    return aggregate(
        diffs_df,
        ["place"],
        "count(*) AS team_games",
        "count(gap) AS compared",
        f"count_if(abs(gap) > {TOLERANCE}) AS differing",
        "avg(gap) AS mean_gap",
        "max(abs(gap)) AS largest_gap",
    ).selectExpr(f"{array(map(repr, STATS))}[place] AS stat", "* EXCEPT (place)")


def compute_errors_by_span(loads_df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Compute the MSE of a team's rolling mean as a forecast of runs, per family and window span.

    All spans are evaluated on the same games: those with a complete window for the longest span.
    """

    def add_forms(subset: TeamSubset) -> DataFrame:
        df = subset.games
        for span in spans:
            forms = {f"{family.name}_{span}": family.block for family in FAMILIES}
            df = with_prior_forms(df, subset.teams, forms, span)
        return df

    runs_exprs = (f"{packed([family.target])} AS {family.block}" for family in FAMILIES)
    forecasts = (
        f"struct('{family.name}' AS family, {span} AS span, {family.name}_{span}[0] AS guess, "
        f"{label_expr(family)} AS label, {is_complete(f'{family.name}_{max(spans)}')} AS is_judged)"
        for family in FAMILIES
        for span in spans
    )
    forms_df = History.of_loads(loads_df.selectExpr("*", *runs_exprs)).apply(add_forms)
    eval_df = forms_df.selectExpr(f"inline({array(forecasts)})").filter(
        "is_judged AND label IS NOT NULL"
    )
    return aggregate(
        eval_df,
        ["family", "span"],
        "count(*) AS games",
        "avg(pow(guess - label, 2)) AS mse",
    )


def compute_feature_importance(data: TrainingData, model: Model) -> DataFrame:
    """Measure each feature's importance on post-cutoff data by fixing it at its training mean.

    `mean_shift` is the mean absolute change in predictions, and `mse_increase` the change in MSE.
    """
    scaled_exprs = data.scaler.scaled()
    means = data.cleaned.selectExpr(*(f"avg({expr})" for expr in scaled_exprs)).first()
    spark = data.features.sparkSession
    # A non-outer explode would make Spark infer a filter, which would score every row twice.
    scored_df = (
        data.later.selectExpr("label", f"{array(scaled_exprs)} AS inputs")
        .withColumn("usual", prediction(spark, model.network, "inputs"))
        .withColumn(
            "held", predict_with_ablation(spark, model.network, "inputs", list(means))
        )
        .selectExpr("label", "usual", "posexplode_outer(held) AS (place, muted)")
    )
    return aggregate(
        scored_df,
        ["place"],
        "count(*) AS n",
        "avg(abs(muted - usual)) AS mean_shift",
        "avg(pow(muted - label, 2) - pow(usual - label, 2)) AS mse_increase",
    ).selectExpr(
        f"{array(map(repr, data.family.means))}[place] AS feature", "* EXCEPT (place)"
    )


def compute_scaling_gap(
    slate_scaled_df: DataFrame, training_scaled_df: DataFrame
) -> DataFrame:
    """Compare forecasts scaled per slate with forecasts scaled by the training ranges.

    Days are bucketed by their number of forecasts, with bucket boundaries at powers of two.
    """
    slate_sizes_df = aggregate(
        slate_scaled_df, ["slate_date"], "count(*) AS n"
    ).selectExpr("slate_date", "shiftleft(1L, length(bin(n)) - 1) AS min_slate_games")
    games_df = (
        skew_join(slate_scaled_df, slate_sizes_df, ["slate_date"])
        .join(training_scaled_df.selectExpr("game_id", "winner AS steady"), "game_id")
        .filter("winner IS NOT NULL AND steady IS NOT NULL")
    )

    def accuracy_expr(margin_col: str) -> str:
        return f"avg(IF(real_winner != 0, int(({margin_col} >= 0) = (real_winner > 0)), NULL))"

    return aggregate(
        games_df,
        ["min_slate_games"],
        "count(*) AS games",
        "count_if((winner >= 0) != (steady >= 0)) AS changed_picks",
        "avg(abs(winner - steady)) AS mean_margin_gap",
        f"{accuracy_expr('winner')} AS slate_accuracy",
        f"{accuracy_expr('steady')} AS training_accuracy",
    )


def fit_pythagorean_exponents(records_df: DataFrame) -> DataFrame:
    """Fit a Pythagorean exponent per season and compare its MSE with the standard exponent's.

    The formula gives log(wins / losses) = exponent * log(scored / allowed), so the fit is a linear
    regression through the origin. Teams with a zero in any of the four values are excluded.
    """
    teams_df = materialize(
        records_df.filter("least(wins, losses, scored, allowed) > 0"), "records"
    )
    run_logit = "ln(scored / allowed)"
    win_logit = "ln(wins / losses)"
    slope_expr = f"try_divide(sum({run_logit} * {win_logit}), sum(pow({run_logit}, 2))) AS exponent"
    exponents_df = aggregate(teams_df, ["season"], slope_expr)
    return aggregate(
        skew_join(teams_df, exponents_df, ["season"], spread_by="team"),
        ["season"],
        "count(*) AS teams",
        "max(exponent) AS exponent",
        f"avg(pow({win_rate('scored', 'allowed', 'exponent')} - real_win_rate, 2)) AS fitted_mse",
        "avg(pow(win_rate - real_win_rate, 2)) AS standard_mse",
    )
