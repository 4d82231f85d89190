"""Mix sources to target weights with exact word budgets.

A source's budget is a number of full epochs plus a remainder. For the remainder, its documents are
ordered by a seeded hash, and a distributed prefix sum finds the cutoff document. The resulting plan
has one row per source, so applying it shuffles no text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    col,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardlake.functions.numbers import is_finite
from wardlake.llm.documents import (
    NON_WHITESPACE,
    WHITESPACE,
    document_key,
    seeded_hash,
    text_or_empty,
)
from wardlake.llm.prefix_sums import add_prefix_sums
from wardlake.operators.lookups import SizedDataFrame, join_lookup, checkpoint_with_size
from wardlake.operators.ranking import add_running_totals
from wardlake.sources.scratch import checkpoint


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing `docs`.

    `cuts` holds each source's full `epochs` and the cutoff of its final, partial epoch. That epoch
    includes documents hashing below `cut_draw`, and `cut_words` words of the one with that hash.
    """

    docs: DataFrame
    sizes: DataFrame
    cuts: SizedDataFrame
    seed: int

    def allotment(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per row."""
        size = col("size")
        doc_hash = col("draw")
        cutoff = col("cut_draw")
        partial_words = (
            when(doc_hash < cutoff, size)
            .when(doc_hash == cutoff, least(size, "cut_words"))
            .otherwise(0)
        )
        sampled_words = (col("epochs") * size + partial_words).alias("taken")
        with_cutoffs = join_lookup(self.sizes, self.cuts, ["source"])
        return with_cutoffs.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with one copy of each row per 0-based `epoch` that samples it.

        In each source, the text that exhausts the budget is truncated after its last sampled word.
        """
        non_blank_docs = self.docs.where(text_or_empty().rlike(NON_WHITESPACE))
        hashed_docs = non_blank_docs.select(
            "source",
            seeded_hash(document_key(), self.seed).alias("draw"),
            struct("*").alias("row"),
        )
        doc_hash = col("draw")
        cutoff = col("cut_draw")
        epochs = col("epochs")
        in_partial_epoch = (doc_hash < cutoff) | (
            (doc_hash == cutoff) & (col("cut_words") > 0)
        )
        copies = (epochs + when(in_partial_epoch, 1).otherwise(0)).cast("int")
        exploded = join_lookup(hashed_docs, self.cuts, ["source"]).select(
            "*", posexplode(array_repeat(lit(True), copies)).alias("epoch", "is_taken")
        )
        text = col("row.text")
        is_cutoff_row = (doc_hash == cutoff) & (col("epoch") == epochs)
        text = when(
            is_cutoff_row, _truncate_to_words(text, col("cut_words"))
        ).otherwise(text)
        row = col("row").withField("text", text).withField("epoch", col("epoch"))
        return exploded.select(row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of `share` times the words in `docs`, by each `source`'s `weight` in `weights`.

    A source's target is capped at `max_epochs` times its size, and the excess is redistributed by
    weight. Each source contributes exactly its target, rounded to a whole number of words.

    Null is a separate source. Sources without a positive weight contribute nothing, and duplicate
    weights are summed. A null or empty text has size 0 and is never sampled; very long texts are
    counted in full. Duplicate rows all count and are treated alike: at the cutoff they split the
    remaining budget equally, rounded down. Rows without an id are hashed by their text.
    """
    size = (
        regexp_count(text_or_empty(), lit(f"{NON_WHITESPACE}+"))
        .cast("long")
        .alias("size")
    )
    doc_hash = seeded_hash(document_key(), seed).alias("draw")
    sizes = checkpoint(docs.select("doc_id", "source", size, doc_hash))
    targets = checkpoint_with_size(
        _compute_source_targets(sizes, weights, share, max_epochs)
    )

    sizes_by_hash = sizes.groupBy("source", "draw").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    cumulative = join_lookup(
        add_prefix_sums(sizes_by_hash, "source", "draw", col("words")),
        targets,
        ["source"],
    )
    remaining = col("remainder") - col("before")
    cutoffs = cumulative.where((remaining >= 0) & (remaining < col("words"))).select(
        *targets.frame.columns,
        col("draw").alias("cut_draw"),
        expr("(remainder - before) DIV copies").alias("cut_words"),
    )
    empty_sources = targets.frame.where(col("source_size") == 0)
    return MixPlan(
        docs,
        sizes,
        checkpoint_with_size(
            cutoffs.unionByName(empty_sources, allowMissingColumns=True)
        ),
        seed,
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to the sources round-robin, in code point order with null last."""
    sources = docs.select("source").distinct()
    ranked = add_running_totals(sources, [], [asc_nulls_last("source")], lit(1))
    weight_index = (col("weight_before") % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's `source_size` and its `target`, also as `epochs` and a `remainder`.

    Uses water-filling: a target is min(cap, level * weight), at the level where the targets sum to
    the budget. Sources reach their caps in order of cap / weight. Assuming that only the first k
    are capped never overestimates the level, and is exact for the correct k.
    """
    size = col("source_size")
    weight = col("weight")
    valid_weights = weights.select("source", weight.cast("double").alias("weight"))
    valid_weights = valid_weights.where(is_finite("weight") & (weight > 0))
    sources = checkpoint(
        sizes.select("source", "size")
        .unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            zeroifnull(F.sum(weight)).alias("weight"),
        )
        .where(size.isNotNull())
    )
    budget = share * (sources.agg(F.sum(size)).first()[0] or 0)

    order = [size / weight, "source"]
    cumulative = add_running_totals(sources.where(weight > 0), [], order, size)
    cumulative = cumulative.select(
        *sources.columns, col("weight_before").alias("size_before")
    )
    level = try_divide(
        budget - max_epochs * col("size_before"),
        col("group_weight") - col("weight_before"),
    )
    level = (
        add_running_totals(cumulative, [], order, weight).agg(F.max(level)).first()[0]
        or 0.0
    )

    target = least((max_epochs * size).cast("double"), level * weight)
    return sources.withColumns(
        {"target": target, "budget": F.round(target).cast("long")}
    ).select(
        "source",
        "source_size",
        "target",
        expr("budget DIV greatest(source_size, 1)").alias("epochs"),
        expr("budget % greatest(source_size, 1)").alias("remainder"),
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    spaced_words = split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    return array_join(F.slice(spaced_words, 1, count.cast("int")), "")
