"""Dashboard filters: the user's selected scope and the available filter options."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.domain import FIRST_YEAR, LAST_YEAR, REGIONS
from roadmart.functions import dates
from roadmart.functions.predicates import in_year_range
from roadmart.operators.unions import labelled_union

type Regions = Mapping[str, Sequence[str]]

# The region table has one row per state. A much larger input is the wrong table and must not be collected.
MAX_LISTED_STATES = 10_000

_DEFAULT_YEARS = range(FIRST_YEAR, LAST_YEAR + 1)


def collect_states_by_region(state_regions: DataFrame) -> Regions:
    """Collect a mapping of region (`regiao`) to states (`uf`) so that state filters can be pushed down as literals."""
    rows = state_regions.select("regiao", "uf").take(MAX_LISTED_STATES + 1)
    if len(rows) > MAX_LISTED_STATES:
        raise ValueError(f"the region table lists more than {MAX_LISTED_STATES} states")
    states_by_region = defaultdict(list)
    for region, state in rows:
        states_by_region[region].append(state)
    return dict(states_by_region)


@dataclass(frozen=True)
class Scope:
    """A dashboard filter on years, regions and states.

    Selected states take precedence over regions. If no states are selected, the selected regions are expanded to their
    states; if that yields none, no state filter applies. None is treated as an empty selection, and None elements are
    ignored. Only the default `Scope()` restricts the study period to states that belong to a region.
    """

    years: Sequence[int] | None = _DEFAULT_YEARS
    regions: Sequence[str] | None = None
    states: Sequence[str] | None = None
    is_default: bool = field(init=False)

    def __post_init__(self):
        is_default = (
            self.years is _DEFAULT_YEARS
            and self.regions is None
            and self.states is None
        )
        object.__setattr__(self, "is_default", is_default)
        for name in ("years", "regions", "states"):
            object.__setattr__(
                self, name, tuple(sorted(set(getattr(self, name) or ()) - {None}))
            )
        if not self.years:
            raise ValueError("choose at least one year")

    def resolve_states(self, regions: Regions = REGIONS) -> list[str] | None:
        """Return the states in scope, or None if no state filter applies."""
        if self.states:
            return list(self.states)
        selected_regions = regions if self.is_default else self.regions
        states = sorted(
            {state for region in selected_regions for state in regions.get(region, ())}
        )
        return states if states or self.is_default else None

    def predicate(self, regions: Regions = REGIONS) -> Column:
        """Build the filter for person rows in scope. Supports year partition pruning and Parquet predicate pushdown."""
        year_filter = F.col("ano").isin(*self.years) & in_year_range(
            min(self.years), max(self.years)
        )
        states = self.resolve_states(regions)
        return year_filter if states is None else year_filter & F.col("uf").isin(states)


def build_filter_options(
    calendar: DataFrame,
    locations: DataFrame,
    regions: Regions = REGIONS,
    chosen_regions: Sequence[str] | None = None,
) -> DataFrame:
    """Build sorted filter options: the calendar's years, all regions, and the selected regions' states in `locations`.

    If the selected regions contain no states, every state in `locations` is listed.
    """
    allowed_states = Scope(regions=chosen_regions).resolve_states(regions)
    states = (
        locations.filter(F.col("uf").isin(allowed_states))
        if allowed_states
        else locations
    )
    region_names = F.explode(F.lit(list(regions)).cast("array<string>"))
    options = {
        "ano": calendar.select(dates.format_year("ano").alias("option_value")),
        "regiao": locations.sparkSession.range(1, numPartitions=1).select(
            region_names.alias("option_value")
        ),
        "uf": states.select(F.col("uf").alias("option_value")),
    }
    sort_position = F.row_number().over(
        Window.partitionBy("filter_name").orderBy("option_value")
    )
    return (
        labelled_union(options, "filter_name")
        .distinct()
        .withColumn("place", sort_position)
    )
