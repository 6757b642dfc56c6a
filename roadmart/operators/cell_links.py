"""Find exactly which cells contain points within a radius of each other, without comparing all pairs of points.

The points in a cell form a *box*, which is summarised by a few *parts*. Each part stores the bounds of its points and
one representative point (`witness`). A pair of parts confirms a link if their representatives are within the radius,
and is pruned if the distance between their bounds exceeds it. Unresolved parts become the boxes of the next iteration,
down to individual points in the worst case.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators import grid
from roadmart.operators.joins import HotKeys
from roadmart.operators.sphere import AXES, CELL_SUBDIVISIONS, RadiusSearch
from roadmart.operators.unions import union_all
from roadmart.sources.scratch import materialize, temporary_tables


def build_cell_graph(
    points: DataFrame, search: RadiusSearch, hot_blocks: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty cells, each with its minimum `spot` as `label`, and the links between them.

    `points` must have `block`, `cell`, a unique `spot`, a position and its unit vector. `hot_blocks` holds the skewed
    `block` keys.
    """
    members = points.withColumns(
        {"box": F.col("cell"), "part": search.part_at(depth=1)}
    )
    cells = materialize(_aggregate_boxes(members).withColumnRenamed("box", "cell"))
    other_cells = cells.select("cell", "label", "parts").toDF(
        "other_cell", "other_label", "other_parts"
    )
    pairs = (
        grid.explode_forward_neighbours(cells, search.reach)
        .join(other_cells, "other_cell")
        .withColumn("link", F.struct("cell", "label", "other_cell", "other_label"))
    )
    confirmed_dfs = []
    with temporary_tables() as checkpoint:
        for depth in count(2):
            comparisons = checkpoint(_compare_box_pairs(pairs, search))
            confirmed_df = comparisons.filter("touches").select("link")
            confirmed_dfs.append(confirmed_df)
            unresolved_df = comparisons.filter(~F.col("touches")).join(
                confirmed_df, "link", "left_anti"
            )
            if unresolved_df.isEmpty():
                break
            members = checkpoint(
                _subdivide_unresolved_parts(
                    members, unresolved_df, search.part_at(depth), hot_blocks
                )
            )
            pairs = _build_box_pairs(unresolved_df, _aggregate_boxes(members))
        return cells.drop("parts"), materialize(
            union_all(*confirmed_dfs).select("link.*")
        )


def _aggregate_boxes(members: DataFrame) -> DataFrame:
    """Return one row per `box`, with its minimum `spot` as `label` and at most `CELL_SUBDIVISIONS**2` `parts`."""
    agg_exprs = [F.count("*").alias("spots"), F.min("spot").alias("witness")]
    for axis in AXES:
        agg_exprs += [
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
        ]
        agg_exprs.append(F.min_by(axis, "spot").alias(axis))
    return (
        members.groupBy("block", "box", "part")
        .agg(*agg_exprs)
        .groupBy("block", "box")
        .agg(
            F.min("witness").alias("label"),
            F.collect_list(F.struct("*")).alias("parts"),
        )
    )


def _compare_box_pairs(pairs: DataFrame, search: RadiusSearch) -> DataFrame:
    """Return one row per box pair with a confirmed `link` (`touches`), else one per unresolved part pair `a`, `b`."""

    def are_neighbours(a: Column, b: Column) -> Column:
        return search.within_radius([a[axis] - b[axis] for axis in AXES])

    def min_distance(axis: str) -> Column:
        gap_after_b = F.col(f"a.low_{axis}") - F.col(f"b.high_{axis}")
        gap_after_a = F.col(f"b.low_{axis}") - F.col(f"a.high_{axis}")
        return F.greatest(gap_after_b, gap_after_a, F.lit(0))

    def project_part(part: str) -> Column:
        return F.struct(
            *(
                f"{part}.{field}"
                for field in ("block", "box", "part", "spots", "witness")
            )
        ).alias(part)

    is_linked = F.col("touches")
    has_neighbours = F.exists(
        "parts", lambda a: F.exists("other_parts", lambda b: are_neighbours(a, b))
    )
    return (
        pairs.withColumn("touches", has_neighbours)
        .withColumn("a", F.explode_outer(F.when(~is_linked, F.col("parts"))))
        .withColumn("b", F.explode_outer(F.when(~is_linked, F.col("other_parts"))))
        .filter(is_linked | search.within_radius([min_distance(axis) for axis in AXES]))
        .select("link", "touches", project_part("a"), project_part("b"))
    )


def _subdivide_unresolved_parts(
    members: DataFrame, unresolved_df: DataFrame, subpart: Column, hot_blocks: HotKeys
) -> DataFrame:
    """Return the points in unresolved parts, promoting each part to a box keyed by its `witness` and subdividing it."""
    unresolved_parts = unresolved_df.select(F.inline(F.array("a", "b"))).distinct()
    # If a box has no more points than available parts, give each point its own part.
    part = F.when(F.col("spots") <= CELL_SUBDIVISIONS**2, F.col("spot")).otherwise(
        subpart
    )
    return (
        hot_blocks.join(members, unresolved_parts, ["block", "box", "part"])
        .withColumns({"box": F.col("witness"), "part": part})
        .select(members.columns)
    )


def _build_box_pairs(unresolved_df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Convert each unresolved pair of parts into the corresponding pair of boxes for the next iteration."""
    parts = boxes.select("box", "parts")
    return (
        unresolved_df.select(
            "link",
            F.col("a.witness").alias("box"),
            F.col("b.witness").alias("other_box"),
        )
        .join(parts, "box")
        .join(parts.toDF("other_box", "other_parts"), "other_box")
    )
