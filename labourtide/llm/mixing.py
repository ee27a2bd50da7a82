"""Mix data to target weights over a hierarchy of domains, languages and sources, without Python UDFs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourtide.llm.batches import text_or_empty
from labourtide.llm.identity import document_key
from labourtide.llm.storage import Materializer, scratch_tables, store
from labourtide.operators.joins import join_lookup, unique_column_name

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``weights`` maps each of ``LEVELS`` to the relative weights of sibling nodes, by name. Unlisted names default to 1.
    ``domains`` maps sources to domains. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the
    corpus token count. No document is used more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"Weights can be given for {LEVELS}")
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(
                self.total_tokens or 0, self.corpus_share, self.max_epochs - 1, *weights
            )
            < 0
        ):
            raise ValueError(
                "Weights and budget can't be negative, and there must be at least one epoch"
            )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. This is the default token count."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S++"))


def build_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per use of a document with its ``domain`` and zero-based ``epoch``.

    Each leaf's documents are concatenated across epochs, with a separate seeded ordering per epoch. The leaf takes
    the shortest prefix that meets its budget from ``compute_token_budgets``, so it overshoots by less than one
    document. The result is independent of the input partitioning.

    A null ``lang`` or ``source`` is treated as ``unknown``. Documents with no tokens use no budget and are included
    if they fall within the prefix. Rows with the same id and text are included or excluded together. Other columns
    pass through, except that ``domain`` and ``epoch`` are replaced. Empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sizes = materialize(_compute_document_sizes(docs, config, tokens))
        plan = store(
            _compute_epoch_cutoffs(
                sizes,
                materialize(_allocate_budgets(sizes, config)),
                config,
                materialize,
            )
        )

    leaf_col, epochs_col, cutoff_col = (
        unique_column_name(name, docs) for name in ("leaf", "epochs", "cutoff")
    )
    docs_with_plan = join_lookup(
        docs.withColumn(leaf_col, _leaf(config)),
        plan.toDF(leaf_col, epochs_col, cutoff_col),
        [leaf_col],
    )
    in_partial_epoch = _place(
        F.xxhash64(document_key()), F.col(epochs_col), config
    ) <= F.col(cutoff_col)
    n_copies = F.col(epochs_col) + F.when(in_partial_epoch, 1).otherwise(0)
    sampled = docs_with_plan.withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    return sampled.withColumn("domain", F.col(leaf_col)["domain"]).drop(
        leaf_col, epochs_col, cutoff_col
    )


def compute_token_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per leaf with its ``LEVELS`` columns, ``n_docs``, ``n_tokens`` and ``budget``.

    Each node's budget is split among its children by weight. Budget beyond a child's capacity is redistributed to its
    siblings first, and to an ancestor's siblings only once those are at capacity. The budgets sum to the total
    unless the whole corpus is too small. A weight of 0 excludes a branch.
    """
    return _allocate_budgets(
        _compute_document_sizes(docs, config, tokens), config
    ).select("leaf.*", "n_docs", "n_tokens", "budget")


def _lookup_or_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return (
        F.coalesce(F.try_element_at(F.create_map(*entries), key), F.lit(default))
        if entries
        else F.lit(default)
    )


def _leaf(config: MixtureConfig) -> Column:
    lang, source = (
        F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))
        for name in ("lang", "source")
    )
    domain = _lookup_or_default(source, config.domains, config.default_domain)
    return F.struct(domain.alias("domain"), lang.alias("lang"), source.alias("source"))


def _place(doc_hash: Column, epoch: Column, config: MixtureConfig) -> Column:
    """Return a document's seeded sort key for the given epoch."""
    return F.xxhash64(F.lit(config.seed), epoch, doc_hash)


def _compute_document_sizes(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    size = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    return docs.select(
        _leaf(config).alias("leaf"),
        F.xxhash64(document_key()).alias("identity"),
        size.alias("size"),
    )


def _allocate_budgets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the total budget top-down. A node's capacity is the sum of its leaves' capacities."""
    leaves = sizes.groupBy("leaf").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("n_tokens")
    )
    weights = {
        level: _lookup_or_default(F.col(level), config.weights.get(level, {}), 1.0)
        for level in LEVELS
    }
    capacity = F.when(
        F.least(*weights.values()) > 0, F.col("n_tokens") * config.max_epochs
    ).otherwise(0)
    leaves = leaves.select("*", "leaf.*").withColumn("capacity", capacity)

    default_budget = sizes.agg(F.round(F.sum("size") * config.corpus_share)).scalar()
    total_budget = (
        default_budget if config.total_tokens is None else F.lit(config.total_tokens)
    )
    parent_budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        node_keys = LEVELS[: depth + 1]
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(node_keys)
            .agg(F.sum("capacity").alias("capacity"))
        )
        nodes = (
            nodes.join(parent_budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", total_budget.cast("long"))
        )
        parent_budgets = _allocate_child_budgets(
            nodes.withColumn("weight", weights[level]), parent_keys, level
        )
    leaf_budgets = leaves.join(parent_budgets, LEVELS, "left")
    return leaf_budgets.select(
        "leaf", "n_docs", "n_tokens", F.zeroifnull("budget").alias("budget")
    )


def _allocate_child_budgets(
    nodes: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children by water-filling, rounded to whole tokens.

    Children saturate in order of capacity / weight. Each child's candidate rate is the remaining budget per unit of
    remaining weight, assuming all earlier children are saturated. The actual rate is the maximum of these.
    """
    siblings = Window.partitionBy(*parent_keys)
    saturation_order = siblings.orderBy(F.expr("capacity / weight"), level)
    prefix_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = saturation_order.orderBy(
        F.expr("capacity / weight").desc(), F.desc(level)
    )
    remaining_budget = (
        F.col("budget") - F.sum("capacity").over(prefix_window) + F.col("capacity")
    )
    with_rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(suffix_window)
    )
    exact_budget = F.least(
        "capacity", F.col("weight") * F.max("rate").over(siblings)
    ).cast("decimal(28,9)")
    running_total = F.sum("exact").over(prefix_window)
    budget = (F.round(running_total) - F.round(running_total - F.col("exact"))).cast(
        "long"
    )
    return with_rates.withColumn("exact", exact_budget).select(
        *parent_keys, level, budget.alias("budget")
    )


def _compute_epoch_cutoffs(
    sizes: DataFrame,
    budgets: DataFrame,
    config: MixtureConfig,
    materialize: Materializer,
) -> DataFrame:
    """Compute each budgeted leaf's number of full ``epochs`` and the inclusive ``cutoff`` key of its partial epoch.

    To avoid sorting a whole leaf, its n documents are aggregated into about sqrt(n) sort key ranges. Only the
    documents in the range where the budget runs out are sorted.
    """
    epochs = F.expr("int(budget div n_tokens)")
    remainder = F.expr("budget % n_tokens")
    shift = 63 - F.floor(F.log2("n_docs") / 2).cast("int")
    quotas = budgets.filter("budget > 0")
    quotas = quotas.select(
        "leaf",
        epochs.alias("epochs"),
        remainder.alias("remainder"),
        shift.alias("shift"),
    )
    keyed_docs = join_lookup(sizes, quotas.filter("remainder > 0"), ["leaf"])
    keyed_docs = keyed_docs.withColumn(
        "place", _place(F.col("identity"), F.col("epochs"), config)
    )
    keyed_docs = materialize(
        keyed_docs.selectExpr(
            "leaf", "remainder", "size", "place", "shiftright(place, shift) AS range"
        )
    )
    cutoff_ranges = _find_budget_cutoff(keyed_docs, "range")
    cutoff_keys = _find_budget_cutoff(
        keyed_docs.drop("remainder").join(cutoff_ranges, ["leaf", "range"]), "place"
    )
    return quotas.join(cutoff_keys, "leaf", "left").select(
        "leaf", "epochs", F.col("place").alias("cutoff")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the first ``order_col`` value that exhausts each leaf's ``remainder``, and the amount left before it."""
    totals = df.groupBy("leaf", "remainder", order_col).agg(F.sum("size").alias("size"))
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("size")
    totals = totals.withColumn("remainder", F.col("remainder") - preceding_tokens)
    return totals.filter("remainder between 1 and size").select(
        "leaf", order_col, "remainder"
    )
