"""Schema definitions shared by all jobs: statistics, keys and the two feature families."""

from dataclasses import dataclass

# Team-game statistics in column order, which is also the model input order.
BATTING = tuple(
    "runs hits doubles triples homers rbi walks strikeouts stolen_bases left_on_base at_bats "
    "ba obp slg ops".split()
)
PITCHING = tuple(
    "runs_p earned_runs_p hits_p doubles_p triples_p homers_p rbi_p walks_p strikeouts_p "
    "stolen_bases_p at_bats_p outs_p pitches_p strikes_p obp_p era_p whip_p".split()
)
STATS = BATTING + PITCHING
RATES = ("ba", "obp", "slg", "ops", "obp_p", "era_p", "whip_p")
PITCHING_SUFFIX = "_p"

SIDES = ("home", "away")
GAME_KEY = ("team", "game_id")

# Number of consecutive games in the rolling mean that measures form.
FORM_WINDOW_SIZE = 5

# Models are trained on games before this date, unless a job overrides the cutoff.
TRAINING_CUTOFF = "2023-01-01"

# Maps column names to Spark SQL types, in column order.
Columns = dict[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def mean_column_names(stats: tuple[str, ...]) -> tuple[str, ...]:
    """Return the rolling-mean column names for `stats`."""
    return tuple(f"{stat}_avg" for stat in stats)


@dataclass(frozen=True)
class Family:
    """The input statistics, model and target for one of the two prediction tasks.

    `block` names the group of statistics (batting or pitching). If `by_starter` is set, the
    starting pitcher's rolling means take precedence over the team's.
    """

    name: str
    model_name: str
    block: str
    stats: tuple[str, ...]
    target: str
    prediction: str
    by_starter: bool = False

    @property
    def means(self) -> tuple[str, ...]:
        """The feature columns, in model input order."""
        return mean_column_names(self.stats)

    @property
    def measures(self) -> tuple[str, ...]:
        """The feature and label columns to profile and filter for outliers, in filter order."""
        return (*self.means, "label")

    @property
    def scaled(self) -> tuple[str, ...]:
        """The feature columns after min-max scaling."""
        return tuple(f"{stat}_scaled" for stat in self.stats)

    @property
    def target_mean(self) -> str:
        """The feature column holding the rolling mean of the target."""
        return f"{self.target}_avg"


ATTACK = Family("attack", "att", "batting", BATTING, "runs", "pred_score")
DEFENCE = Family(
    "defence", "def", "pitching", PITCHING, "runs_p", "pred_loss", by_starter=True
)
FAMILIES = (ATTACK, DEFENCE)
