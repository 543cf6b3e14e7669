"""Resample a corpus to match target token shares by source, language and topic simultaneously.

Spark sums the tokens in each cell, i.e. each combination of dimension levels. Iterative proportional fitting (raking)
then finds one factor per level such that the weighted token counts meet all targets. A document's sampling rate is the
product of its levels' factors and is joined in from the cell table.

Every level has its own target and factor, regardless of size. Nulls map to ``OTHER``, as do unlisted levels of a
dimension with explicit targets. A small cell table is raked on the driver and its rates are broadcast; a large one is
raked in Spark with the same algorithm, and its skewed cells are salted for the join.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsnap.functions.literals import literal, literal_list
from ratingsnap.llm import topics
from ratingsnap.llm.batches import map_values
from ratingsnap.llm.documents import DOC_KEY, TEXT
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import materialize_as_table

DIMENSIONS = ("source", "lang", "topic")
OTHER = "*"

# For each dimension, the relative weight of each level.
Weights = Mapping[str, Mapping[str, float]]

_TOLERANCE = 1e-9
_MAX_FACTOR = 1e12
_DRIVER_CELLS = 50_000
_MAX_DRIVER_LEVELS = 100_000
_SALT_GRANULARITY = 100_000
_LEVEL_COLUMNS = [f"{name}_level" for name in DIMENSIONS]


class RakingConvergenceError(ArithmeticError):
    """Raised when the sampling rates do not converge within ``max_sweeps`` iterations."""


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target mixture.

    ``targets`` need not sum to 1, and a level with no weight is excluded. A dimension without targets uses its current
    shares raised to the power ``smoothing``; if a level is too small, its shortfall is redistributed to the others. The
    token budget is ``token_share`` times the corpus size, and no document appears more than ``max_epochs`` times.

    ``topic`` and ``tokens`` are optional column names. By default, words are counted as tokens, and at most
    ``n_topics`` topics are fitted on all documents, or on a sample of size ``topic_sample`` if set. Raking fails if it
    has not converged after ``max_sweeps`` iterations.
    """

    targets: Weights | None = None
    token_share: float = 0.5
    max_epochs: int = 1
    smoothing: float = 0.5
    topic: str | None = None
    tokens: str | None = None
    seed: int = 0
    n_topics: int = topics.TOPICS
    topic_sample: int | None = None
    max_sweeps: int = 100_000

    def __post_init__(self):
        if self.token_share <= 0 or self.max_epochs < 1:
            raise ValueError("token_share and max_epochs must be positive")
        for dimension, weights in (self.targets or {}).items():
            if dimension not in DIMENSIONS or min(weights.values(), default=-1) < 0:
                raise ValueError(
                    f"targets need one of {DIMENSIONS} and weights of 0 or more; check {dimension!r}"
                )


@dataclass(frozen=True)
class Calibration:
    """Per-level raking ``factors``, with the target (``wanted``) and ``expected`` token counts.

    The two counts differ only where the corpus cannot meet the targets within the configured ``max_epochs``.
    """

    factors: Weights
    wanted: Weights
    expected: Weights


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return each input row's ``doc_id``, levels, ``n_tokens``, calibrated ``rate`` and sampled number of ``copies``.

    ``rate`` is the expected number of copies, so it is a probability when ``max_epochs`` is 1. Sampling hashes the id,
    text and seed, so reruns, retried tasks and duplicate rows get the same result, and rows with a null id are sampled
    by text. Long texts are not truncated; null and empty texts have no tokens and are sampled at their cell's rate.
    Other columns are ignored, and empty input produces empty output.
    """
    profiles = materialize_as_table(_profile_documents(docs, config)[0])
    sampled = _sample_copy_counts(
        profiles, _materialize_cells(profiles, config), config
    )
    return sampled.select("doc.doc_id", *DIMENSIONS, "n_tokens", "rate", "copies")


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the input rows with all columns, each repeated according to its ``copies`` in :func:`plan_mixture`.

    Texts are profiled twice, once for counting and once for sampling, to avoid shuffling them to a materialized plan.
    """
    profiles, topic = _profile_documents(docs, config)
    sampled = _sample_copy_counts(
        _extract_features(docs, config, topic=topic, row=F.expr("struct(*)")),
        _materialize_cells(profiles, config),
        config,
    )
    return sampled.selectExpr("row", "explode(array_repeat(0, copies))").select("row.*")


def calibrate(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> Calibration:
    """Rake the corpus's token counts and collect per-level metrics. Weights of missing levels are redistributed.

    Intended for inspection; raises if there are too many levels to collect. :func:`plan_mixture` has no such limit.
    """
    cells = _materialize_cells(_profile_documents(docs, config)[0], config)
    if cells.count() <= _DRIVER_CELLS:
        return rake(_collect_cell_tokens(cells), config.targets or {}, config)
    raked = _rake_in_spark(cells, config)
    metrics = {"factors": {}, "wanted": {}, "expected": {}}
    for name in DIMENSIONS:
        agg_exprs = (
            f"max({name}_factor) AS factors",
            f"max({name}_wanted) AS wanted",
            "sum(tokens * rate) AS expected",
        )
        levels = (
            aggregate(raked, [f"{name}_level AS level"], *agg_exprs)
            .limit(_MAX_DRIVER_LEVELS + 1)
            .collect()
        )
        if len(levels) > _MAX_DRIVER_LEVELS:
            raise ValueError(
                f"{name} has too many levels to collect; aggregate the result of plan_mixture instead"
            )
        for metric, by_dimension in metrics.items():
            by_dimension[name] = {row.level: row[metric] for row in levels}
    return Calibration(**metrics)


def rake(
    cells: Mapping[tuple[str, ...], int], targets: Weights, config: MixtureConfig
) -> Calibration:
    """Run iterative proportional fitting: scale each dimension's factors to its targets until the rates converge."""
    tokens = np.array(list(cells.values()), float)
    levels = {}
    level_indices = {}
    target_tokens = {}
    factors = {}
    for axis, name in enumerate(DIMENSIONS):
        levels[name], level_indices[name] = np.unique(
            np.array([cell[axis] for cell in cells], object), return_inverse=True
        )
        sizes = np.bincount(level_indices[name], tokens)
        budget = config.token_share * tokens.sum()
        if name in targets:
            weights = np.array(
                [targets[name].get(level, 0.0) for level in levels[name]], float
            )
        else:
            weights = np.maximum(sizes, 1.0) ** config.smoothing
        active_weights = weights * (sizes > 0)
        capacity = config.max_epochs * sizes
        target_tokens[name] = active_weights * _solve_tokens_per_weight(
            budget,
            partial(_split_by_capacity, active_weights, capacity),
            name not in targets,
        )
        factors[name] = (weights > 0) * config.token_share ** (1 / len(DIMENSIONS))

    def compute_rates() -> np.ndarray:
        return np.minimum(
            config.max_epochs,
            prod(factors[name][level_indices[name]] for name in DIMENSIONS),
        )

    def compute_expected_tokens(name: str) -> np.ndarray:
        return np.bincount(level_indices[name], tokens * compute_rates())

    for _ in range(config.max_sweeps):
        previous_rates = compute_rates()
        for name in DIMENSIONS:
            expected_tokens = compute_expected_tokens(name)
            correction = np.divide(
                target_tokens[name],
                expected_tokens,
                out=np.ones(len(expected_tokens)),
                where=expected_tokens > 0,
            )
            factors[name] = np.minimum(factors[name] * correction, _MAX_FACTOR)
        if np.allclose(previous_rates, compute_rates(), rtol=0, atol=_TOLERANCE):
            break
    else:
        raise RakingConvergenceError(
            f"the rates have not settled after {config.max_sweeps} sweeps"
        )

    def key_by_level(values: Mapping[str, np.ndarray]) -> Weights:
        return {
            name: dict(zip(levels[name], values[name].tolist())) for name in DIMENSIONS
        }

    return Calibration(
        key_by_level(factors),
        key_by_level(target_tokens),
        key_by_level({name: compute_expected_tokens(name) for name in DIMENSIONS}),
    )


def _sample_copy_counts(
    profiles: DataFrame, cells: DataFrame, config: MixtureConfig
) -> DataFrame:
    with_levels = profiles.selectExpr("*", *_levels(config))
    if cells.count() <= _DRIVER_CELLS:
        with_rates = with_levels.join(
            F.broadcast(_rake_on_driver(cells, config)), _LEVEL_COLUMNS, "left"
        )
    else:
        with_rates = _salted_join(with_levels, _rake_in_spark(cells, config))
    uniform_draw = f"shiftrightunsigned(xxhash64(doc, {config.seed}L), 11) / pow(2, 53)"
    return with_rates.selectExpr("*", f"int(ceil(rate - {uniform_draw})) AS copies")


def _salted_join(profiles: DataFrame, raked: DataFrame) -> DataFrame:
    """Join each row to its cell's ``rate``, salting so no key has much over ``1 / _SALT_GRANULARITY`` of the rows.

    Fewer than ``_SALT_GRANULARITY`` cells can exceed that share, so their salt counts are safe to broadcast.
    """
    rows_per_salt = raked.selectExpr(
        f"sum(documents) DIV {_SALT_GRANULARITY} + 1"
    ).first()[0]
    rates = raked.selectExpr(
        *_LEVEL_COLUMNS, "rate", f"ceil(documents / {rows_per_salt}) AS salts"
    )
    with_salt_counts = profiles.join(
        F.broadcast(rates.filter("salts > 1").drop("rate")), _LEVEL_COLUMNS, "left"
    )
    salted_profiles = with_salt_counts.selectExpr(
        "* EXCEPT (salts)", "pmod(xxhash64(doc), coalesce(salts, 1)) AS salt"
    )
    salted_rates = rates.selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, salts - 1)) AS salt"
    )
    return skew_join(
        salted_profiles,
        salted_rates,
        [*_LEVEL_COLUMNS, "salt"],
        "left",
        nulls_match=True,
    )


def _profile_documents(
    docs: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, Column]:
    """Return each row's ``doc``, dimensions and ``n_tokens``, plus an expression for the same topic over ``docs``.

    Tokenization is the most expensive step, so a fit on all documents reuses its term counts for topic assignment.
    """
    if config.topic:
        topic = F.col(config.topic).cast("string")
    elif config.topic_sample is not None:
        topic = topics.fit(
            docs, config.n_topics, config.topic_sample, config.seed
        ).topic()
    else:
        with_term_counts = materialize_as_table(
            _extract_features(
                docs, config, terms=topics.term_counts_column(config.seed)
            )
        )
        model = topics.fit(
            with_term_counts, config.n_topics, None, config.seed, "terms"
        )
        return (
            with_term_counts.withColumn("topic", model.topic("terms")).drop("terms"),
            model.topic(),
        )
    return _extract_features(docs, config, topic=topic), topic


def _extract_features(
    docs: DataFrame, config: MixtureConfig, **extra_columns: Column
) -> DataFrame:
    word_count = map_values(
        F.expr(f"binary({TEXT})"), lambda text: len(text.split()), "bigint"
    )
    token_count = F.col(config.tokens) if config.tokens else word_count
    return docs.select(
        *map(
            F.expr,
            [f"{DOC_KEY} AS doc", "string(source) AS source", "string(lang) AS lang"],
        ),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def _levels(config: MixtureConfig) -> list[str]:
    levels = {name: name for name in DIMENSIONS}
    for name, weights in (config.targets or {}).items():
        levels[name] = f"IF({name} IN ({literal_list(list(weights))}), {name}, NULL)"
    return [
        f"coalesce({level}, {literal(OTHER)}) AS {name}_level"
        for name, level in levels.items()
    ]


def _materialize_cells(profiles: DataFrame, config: MixtureConfig) -> DataFrame:
    agg_exprs = "sum(n_tokens) AS tokens", "count(*) AS documents"
    return materialize_as_table(aggregate(profiles, _levels(config), *agg_exprs))


def _collect_cell_tokens(cells: DataFrame) -> dict[tuple[str, ...], int]:
    return {
        tuple(levels): tokens
        for *levels, tokens in sorted(cells.select(*_LEVEL_COLUMNS, "tokens").collect())
    }


def _rake_on_driver(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    """Rake on the driver and return each cell's levels and ``rate``."""
    token_counts = _collect_cell_tokens(cells)
    factors = rake(token_counts, config.targets or {}, config).factors
    products = (
        prod(factors[name][level] for name, level in zip(DIMENSIONS, cell))
        for cell in token_counts
    )
    rows = [
        (*cell, min(float(config.max_epochs), product))
        for cell, product in zip(token_counts, products)
    ]
    schema = ", ".join(
        [*(f"{level} string" for level in _LEVEL_COLUMNS), "rate double"]
    )
    return cells.sparkSession.createDataFrame(rows, schema).coalesce(1)


def _solve_tokens_per_weight(
    budget: float, split_fn: Callable[[float], tuple[float, float]], redistribute: bool
) -> float:
    """Solve for the scale that converts weights to token counts.

    With ``redistribute``, the scale increases until the other levels cover the shortfall of those at capacity. Given a
    scale, ``split_fn`` returns the total tokens of the capped levels and the total weight of the rest.
    """
    scale = 0.0
    while True:
        capped_tokens, remaining_weight = split_fn(scale)
        next_scale = (
            (budget - capped_tokens) / remaining_weight if remaining_weight else scale
        )
        if not redistribute or next_scale <= scale * (1 + _TOLERANCE):
            return next_scale
        scale = next_scale


def _split_by_capacity(
    weights: np.ndarray, room: np.ndarray, scale: float
) -> tuple[float, float]:
    is_capped = scale * weights > room
    return room[is_capped].sum(), weights[~is_capped].sum()


def _split_by_capacity_in_spark(levels: DataFrame, scale: float) -> tuple[float, float]:
    is_capped = f"{scale}D * present > room"
    return levels.selectExpr(
        f"sum(IF({is_capped}, room, 0))", f"sum(IF({is_capped}, 0, present))"
    ).first()


def _compute_targets_in_spark(
    cells: DataFrame, name: str, budget: float, config: MixtureConfig
) -> DataFrame:
    """Return the target token count and initial factor for each level of a dimension."""
    target_weights = (config.targets or {}).get(name)
    weight_sql = f"pow(greatest(size, 1), {config.smoothing}D)"
    if target_weights:
        entries = ", ".join(
            f"{literal(level)}, {float(value)}D"
            for level, value in target_weights.items()
        )
        weight_sql = f"coalesce(map({entries})[{name}_level], 0D)"
    levels = aggregate(cells, [f"{name}_level"], "sum(tokens) AS size").selectExpr(
        "*", f"{weight_sql} AS weight"
    )
    levels = levels.selectExpr(
        "*",
        "IF(size > 0, weight, 0) AS present",
        f"{config.max_epochs}D * size AS room",
    )
    return levels.selectExpr(
        f"{name}_level",
        f"present * {_solve_tokens_per_weight(budget, partial(_split_by_capacity_in_spark, levels), not target_weights)}D AS {name}_wanted",
        f"IF(weight > 0, {config.token_share ** (1 / len(DIMENSIONS))}D, 0) AS {name}_factor",
    )


def _rake_in_spark(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    """Run :func:`rake` as aggregations and joins. Return each cell with its targets, factors and ``rate``."""
    rate = F.least(
        F.lit(float(config.max_epochs)),
        prod(F.col(f"{name}_factor") for name in DIMENSIONS),
    )
    raked = cells
    budget = config.token_share * cells.selectExpr("sum(tokens)").first()[0]
    for name in DIMENSIONS:
        raked = skew_join(
            raked,
            _compute_targets_in_spark(cells, name, budget, config),
            [f"{name}_level"],
        )
    raked = materialize_as_table(raked.withColumn("rate", rate))
    for _ in range(config.max_sweeps):
        raked = raked.withColumn("before", F.col("rate"))
        for name, level in zip(DIMENSIONS, _LEVEL_COLUMNS):
            with_totals = skew_join(
                raked, aggregate(raked, [level], "sum(tokens * rate) AS drawn"), [level]
            )
            factor = F.expr(
                f"least({name}_factor * IF(drawn > 0, {name}_wanted / drawn, 1), {_MAX_FACTOR}D)"
            )
            scaled = with_totals.withColumn(f"{name}_factor", factor).withColumn(
                "rate", rate
            )
            raked = materialize_as_table(scaled.drop("drawn"))
        if raked.filter(f"abs(rate - before) > {_TOLERANCE}D").isEmpty():
            return raked
    raise RakingConvergenceError(
        f"the rates have not settled after {config.max_sweeps} sweeps"
    )
