"""Entity identity lookup: the entity version that a rating refers to, and its customer code and tax id."""

from pyspark.sql import DataFrame

from ratingsnap.functions import context
from ratingsnap.operators.asof import asof_join
from ratingsnap.operators.hot_keys import HotKeys
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.plans.scenarios import RATING_KEY
from ratingsnap.sources.warehouse import Warehouse


def codes_by_version(warehouse: Warehouse) -> DataFrame:
    """Return one row per entity version, with its ``(cdi, afm)`` as ``legacy_codes`` and ``current_codes``.

    Each column holds the maximum pair in its generation, or null if that generation lacks the version.
    """
    codes = union_by_name(
        warehouse["entity_legacy"].selectExpr(
            "entity_id", "version_id", "struct(cdi, afm) AS legacy_codes"
        ),
        warehouse["entity_current"].selectExpr(
            "entity_id", "version_id", "struct(cdi, afm) AS current_codes"
        ),
    )
    return aggregate(
        codes.filter("entity_id IS NOT NULL AND version_id IS NOT NULL"),
        ["entity_id", "version_id"],
        "max(legacy_codes) AS legacy_codes",
        "max(current_codes) AS current_codes",
    )


def with_identity(
    ratings: DataFrame, warehouse: Warehouse, *, pinned_only: bool = False
) -> DataFrame:
    """Add each selected rating's ``entity_version`` and that version's codes in both generations.

    A blank context pins no version, so it falls back to the latest version as of the rating's load time, or 0.
    ``pinned_only`` skips that lookup, for callers that do not need unpinned ratings.
    """
    version_expr = context.entity_version("context")
    if not pinned_only:
        ratings = ratings.join(
            _newest_visible_versions(ratings, warehouse["entity_legacy"]),
            list(RATING_KEY),
            "left",
        )
        version_expr = f"coalesce({version_expr}, visible_version, 0)"
    versioned_ratings = ratings.selectExpr(
        "*", f"{version_expr} AS entity_version"
    ).drop("visible_version")
    codes = codes_by_version(warehouse).withColumnRenamed(
        "version_id", "entity_version"
    )
    return versioned_ratings.join(codes, ["entity_id", "entity_version"], "left")


def unpinned_versions(scenarios: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the latest entity version (0 if none) as of each load of a scenario with a blank context."""
    unpinned = scenarios.filter(
        f"entity_id IS NOT NULL AND {context.is_blank('context')}"
    )
    versions = entities.selectExpr(
        "entity_id", "loaded_at", "struct(version_id, loaded_at) AS newest"
    )
    lookup_keys = unpinned.select("entity_id", "loaded_at").distinct()
    hot_keys = HotKeys.of(["entity_id"], unpinned, entities)
    return asof_join(
        lookup_keys, versions, ["entity_id"], "loaded_at", "newest", hot_keys
    ).selectExpr(
        "entity_id",
        "loaded_at",
        "coalesce(newest.version_id, 0) AS entity_version",
        "newest.loaded_at AS version_loaded_at",
    )


def _newest_visible_versions(ratings: DataFrame, entities: DataFrame) -> DataFrame:
    # With one selected rating per entity and report date, a range join is cheaper than a window-based as-of join.
    unpinned = ratings.filter(context.is_blank("context")).selectExpr(
        *RATING_KEY, "loaded_at AS seen_at"
    )
    visible_versions = skew_join(
        entities, unpinned, ["entity_id"], where="loaded_at <= seen_at"
    )
    return aggregate(
        visible_versions,
        RATING_KEY,
        "max(struct(loaded_at, version_id)).version_id AS visible_version",
    )
