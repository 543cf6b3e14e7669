"""Distribution of reported entities and their assets by grade, fiscal year and size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.functions.grades import grade_level
from ratingsnap.operators.ordered import along_order, total, total_before
from ratingsnap.operators.reduce import aggregate, greatest_per_key


def deduplicate_by_entity(report: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each entity's report row with the highest ``statement_key`` to avoid double counting."""
    return greatest_per_key(report, ["entity_id"], ["statement_key", *columns]).drop(
        "statement_key"
    )


def distribution(report: DataFrame) -> DataFrame:
    """Aggregate entity counts and amounts by grade and fiscal year, with subtotals for each and a grand total."""
    measures = (
        "element_at(array('grade_year', 'grade', 'year', 'all'), CAST(grouping_id() + 1 AS INT)) AS total_kind",
        "count(*) AS entities",
        "count_if(kind = 'placeholder') AS placeholders",
        "sum(sales) AS sales",
        "sum(assets) AS assets",
    )
    entities = deduplicate_by_entity(
        report, "grade", "fiscal_year", "kind", "sales", "assets"
    )
    totals = entities.cube("grade", "fiscal_year").agg(*map(F.expr, measures))
    return totals.selectExpr("total_kind", "* EXCEPT (total_kind)")


def largest_by_grade(report: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` entities by assets in each grade.

    Spark also applies the rank limit before the shuffle, so a grade's task receives only each partition's top rows.
    """
    entities = deduplicate_by_entity(
        report, "grade", "cdi", "fiscal_year", "assets"
    ).filter("assets IS NOT NULL")
    size_rank_sql = "row_number() OVER (PARTITION BY grade ORDER BY assets DESC, entity_id) AS size_rank"
    ranked = entities.selectExpr(
        "grade", size_rank_sql, "entity_id", "cdi", "fiscal_year", "assets"
    )
    return ranked.filter(f"size_rank <= {top_n:d}")


def aggregate_by_firm(report: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row per cluster with multiple reported entities. ``report`` must include ``grade_label``."""
    members = deduplicate_by_entity(report, "grade_label", "assets").join(
        clusters.filter("cluster_size > 1"), "entity_id"
    )
    firms = aggregate(
        members.selectExpr("*", f"{grade_level('grade_label')} AS grade_level"),
        ["cluster_id", "cluster_size"],
        "count(*) AS reported_entities",
        "sum(assets) AS assets",
        "min(grade_level) AS best_level",
        "max(grade_level) AS worst_level",
    )
    return firms.filter("reported_entities > 1")


def concentration(report: DataFrame) -> DataFrame:
    """Rank entities with positive assets from largest to smallest, with the cumulative sum and share of assets."""
    running_totals = along_order(
        deduplicate_by_entity(report, "assets").filter("assets > 0"),
        keys=[],
        order_by=["-assets", "entity_id"],
        larger_entities=total_before("1"),
        larger_assets=total_before("assets"),
        all_assets=total("assets"),
    )
    return running_totals.selectExpr(
        "entity_id",
        "larger_entities + 1 AS size_rank",
        "assets",
        "CAST(larger_assets + assets AS DECIMAL(31, 3)) AS cumulative_assets",
        "CAST(larger_assets + assets AS DOUBLE) / CAST(all_assets AS DOUBLE) AS cumulative_share",
    )
