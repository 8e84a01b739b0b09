"""Mixing sources to target weights, in blocks of tokens.

Each source's documents are concatenated in `doc_id` order and split into fixed-length blocks. Every
output shard samples a block count per source, each slot is mapped through the source's permutation
to a block number, and the blocks are joined on that number. Planning uses token counts only; texts
are shuffled only when an output needs them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameform.functions.numbers import double
from gameform.llm.mix_schedule import (
    draw_counts,
    allocate_slots_evenly,
    fill_slots,
    build_runs,
)
from gameform.llm.offsets import with_offsets
from gameform.llm.rows import key_and_deduplicate, row_key
from gameform.operators.frames import (
    aggregate,
    create_small_dataframe,
    with_pushdown_barrier,
)
from gameform.operators.joins import is_small, skew_join
from gameform.sources.scratch import materialize

# Matches a word and its trailing ASCII whitespace, so concatenating words reconstructs the text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

# Number of (shard, source) counts sampled by one task.
COUNTS_PER_GROUP = 1 << 21

# Maximum run of one source's slots in a shard. Longer runs are split across tasks.
SLOTS_PER_RUN = 64

_SOURCE_COLUMNS = ("source_no", "source_size", "quota")
_RUN_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("shard", "seat", "draw", "count", *_SOURCE_COLUMNS)
)
_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, length bigint"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    `weights` maps sources to weights, and unlisted sources get 0. A sequence is assigned cyclically
    to the sources in code-point order, nulls last. The token budget is `volume` times the corpus
    size, with each source capped at `max_epochs` times its own size. Tokens are the words of
    `text`, unless `token_column` names an array column to use, such as token ids.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    block_length: int = 1024
    shards: int = 64
    seed: int = 0
    token_column: str | None = None

    @property
    def key(self) -> str:
        """SQL for the row key. Rows with the same key are interchangeable in the mix."""
        return row_key(self.token_column or "text", "source IS NULL", "source")

    def tokens(self, prefix: str = "") -> str:
        """Return SQL for a document's tokens, qualifying the column name with `prefix`."""
        if self.token_column:
            return prefix + self.token_column
        return f"regexp_extract_all({prefix}text, r'{WORD_PATTERN}', 0)"

    def with_weights(self, sources_df: DataFrame) -> DataFrame:
        """Add each source's `weight`, looked up by `source` name or by `source_no` position."""
        by_name = isinstance(self.weights, Mapping)
        weights = list(map(float, self.weights.values() if by_name else self.weights))
        if not all(0 <= weight < np.inf for weight in weights):
            raise ValueError("weights must be finite and not negative")
        if by_name:
            keys = self.weights
            key_type = "string"
            join_condition = "source <=> named"
        else:
            keys = range(len(weights))
            key_type = "int"
            join_condition = f"source_no % {len(weights)} = named"
        schema = f"named {key_type}, weight double"
        weights_df = create_small_dataframe(
            sources_df.sparkSession, zip(keys, weights), schema
        )
        return (
            sources_df.join(weights_df, F.expr(join_condition), "left")
            .fillna(0.0, "weight")
            .drop("named")
        )


@dataclass(frozen=True)
class Mix:
    """A mix plan: document offsets within each source (`packed`) and block assignments (`slots`)."""

    docs: DataFrame
    recipe: Recipe
    packed: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's token count (`size`) and tokens sampled (`taken`), including repeats.

        `source_size` and `target` are the available and target token counts of the row's source.
        """
        sampled_df = aggregate(self._spans(), ["row_no"], "sum(n_tokens) AS taken")
        return self.packed.join(sampled_df, "row_no", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per block with its `shard`, `slot`, `source` and `tokens`.

        `doc_ids` lists the block's documents in order, and `lengths` their token counts within it.
        """
        spans_sql = (
            "collect_list(struct(shard, slot, start, first_token, n_tokens)) AS spans"
        )
        doc_spans_df = aggregate(self._spans(), ["row_no", "key"], spans_sql)
        docs = key_and_deduplicate(self.docs, self.recipe.key).join(doc_spans_df, "key")
        tokenized_df = with_pushdown_barrier(docs, tokens=self.recipe.tokens("doc."))
        spans_df = tokenized_df.selectExpr(
            "key", "doc.source", "tokens", "inline(spans)"
        )
        slice_sql = "struct(start, key.doc_id, slice(tokens, first_token + 1, n_tokens) AS tokens)"
        group_keys = ["shard", "slot", "source"]
        return aggregate(
            spans_df, group_keys, f"sort_array(collect_list({slice_sql})) AS pieces"
        ).selectExpr(
            *group_keys,
            "flatten(pieces.tokens) AS tokens",
            "pieces.doc_id AS doc_ids",
            "transform(pieces, piece -> size(piece.tokens)) AS lengths",
        )

    def excerpts(self) -> DataFrame:
        """Return one row per contiguous range of words sampled from a document in an epoch.

        `doc` is the input row with `text` set to that range, usually the whole document. `shard`,
        `slot` and `row_no` give its position in the mix, taken from its first block.
        """
        if self.recipe.token_column:
            raise ValueError("only a mix of words can be turned back into texts")
        running_total_sql = (
            "sum(n_tokens) OVER (PARTITION BY row_no, epoch ORDER BY first_token)"
        )
        spans_df = self._spans().selectExpr(
            "*", f"first_token + n_tokens - {running_total_sql} AS left_out"
        )
        merged_spans_df = aggregate(
            spans_df,
            ["row_no", "key", "size", "epoch", "left_out"],
            "min(struct(first_token, shard, slot)) AS first",
            "sum(n_tokens) AS n_tokens",
        )
        doc_spans_df = aggregate(
            merged_spans_df,
            ["row_no", "key", "size"],
            "collect_list(struct(first.*, n_tokens)) AS stretches",
            "min(n_tokens) < size AS is_cut",
        )
        docs = key_and_deduplicate(self.docs, self.recipe.key).join(doc_spans_df, "key")
        tokenized_df = with_pushdown_barrier(
            docs, words=f"IF(is_cut, {self.recipe.tokens('doc.')}, NULL)"
        )

        def build_excerpt(span: Column) -> Column:
            span_text = F.array_join(
                F.slice("words", span.first_token + 1, span.n_tokens), ""
            )
            text = F.when(span.n_tokens < F.col("size"), span_text).otherwise(
                F.col("doc.text")
            )
            position_cols = span.shard.alias("shard"), span.slot.alias("slot"), "row_no"
            return F.struct(
                *position_cols, F.col("doc").withField("text", text).alias("doc")
            )

        return tokenized_df.select(F.inline(F.transform("stretches", build_excerpt)))

    def documents(self) -> DataFrame:
        """Return the `excerpts` in sampled order, with only the input columns."""
        return self.excerpts().orderBy("shard", "slot", "row_no").select("doc.*")

    def _spans(self) -> DataFrame:
        """Return the document spans in each slot, as `n_tokens` tokens starting at `first_token`."""
        block_length = self.recipe.block_length
        blocks_sql = f"explode(sequence(start DIV {block_length}, (start + size - 1) DIV {block_length})) AS block"
        start_sql = f"greatest(start, block * {block_length})"
        end_sql = f"least(start + size, block * {block_length} + length)"
        # Force a sort-merge join. The slots grow with the corpus, but the planner estimates their
        # size from the small sources table and would broadcast them however large they are.
        slots_df = self.slots.hint("merge")
        return (
            self.packed.filter("size > 0")
            .selectExpr("row_no", "key", "source_no", "start", "size", blocks_sql)
            .join(slots_df, ["source_no", "block"])
            .selectExpr(
                "*",
                f"{start_sql} - start AS first_token",
                f"{end_sql} - {start_sql} AS n_tokens",
            )
            .filter("n_tokens > 0")
        )


def mix_sources(docs: DataFrame, recipe: Recipe) -> Mix:
    """Plan a mix of documents with `doc_id`, `source` and `text` columns.

    Each source contributes its target, rounded to a whole token. The mix is deterministic for a
    given input and recipe. Null is treated as a regular source. Null, empty or blank texts have no
    tokens and are never sampled; long texts span as many blocks as needed. Rows with null or
    duplicate ids are each packed. Empty input produces an empty mix. The number of sources is
    unbounded, since per-source statistics stay in a DataFrame.
    """
    size_sql = f"bigint(coalesce(array_size({recipe.tokens()}), 0)) AS size"
    # These two columns form a null-safe join key that sorts the null source last.
    source_key = {
        "unnamed": F.expr("source IS NULL"),
        "name": F.expr("coalesce(source, '')"),
    }
    sizes_df = materialize(
        docs.selectExpr(f"{recipe.key} AS key", "source", size_sql), "sizes"
    )
    totals_df = materialize(
        aggregate(sizes_df, ["source"], "sum(size) AS source_size"), "totals"
    )
    numbered_df = with_offsets(
        totals_df.withColumns(source_key),
        list(source_key),
        source_no="1",
        base="source_size",
    )
    sources_df = _with_quotas(
        materialize(recipe.with_weights(numbered_df), "sources"), recipe
    )

    keyed_df = sizes_df.withColumns(source_key).drop("source")
    offsets_df = with_offsets(keyed_df, [*source_key, "key"], row_no="1", offset="size")
    if is_small(sources_df):
        packed_df = offsets_df.join(F.broadcast(sources_df), list(source_key))
    else:
        packed_df = skew_join(
            offsets_df, sources_df, list(source_key), spread_by="row_no"
        )
    packed_df = packed_df.selectExpr("*", "offset - base AS start")
    return Mix(docs, recipe, packed_df, _slots(sources_df, recipe))


def capped_share(sources_df: DataFrame, total: float) -> str:
    """Return SQL for a row's share of `total` by `weight`, redistributing any excess over `cap`.

    Uses water-filling: each pass raises the share per unit weight until no more rows hit their cap.
    """
    share_per_weight = 0.0
    while True:
        is_capped = f"{double(share_per_weight)} * weight > cap"
        sum_exprs = f"sum(IF({is_capped}, cap, 0))", f"sum(IF({is_capped}, 0, weight))"
        capped_total, uncapped_weight = sources_df.selectExpr(*sum_exprs).first()
        if (
            not uncapped_weight
            or (total - capped_total) / uncapped_weight <= share_per_weight
        ):
            return f"least({double(share_per_weight)} * weight, cap)"
        share_per_weight = (total - capped_total) / uncapped_weight


def _with_quotas(sources_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each source's token `target`, integer token `quota` and required block count (`owed`)."""
    (total_tokens,) = sources_df.selectExpr("coalesce(sum(source_size), 0)").first()
    with_caps_df = sources_df.selectExpr(
        "*", f"{double(recipe.max_epochs)} * source_size AS cap"
    )

    def count_blocks(num_tokens: str) -> str:
        return f"(({num_tokens} + {recipe.block_length - 1}) DIV {recipe.block_length})"

    epoch_size = "greatest(source_size, 1)"
    block_quota_sql = f"(quota DIV {epoch_size}) * {count_blocks(epoch_size)} + {count_blocks(f'quota % {epoch_size}')} AS owed"
    return (
        with_caps_df.selectExpr(
            "*", f"{capped_share(with_caps_df, recipe.volume * total_tokens)} AS target"
        )
        .selectExpr("*", "bigint(least(rint(target), cap)) AS quota")
        .selectExpr("*", block_quota_sql)
    )


def _slots(sources_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Assign a source block to every slot.

    The multinomial is sampled in two stages. Each shard's slots are first allocated to large groups
    of sources, then one task per group allocates them to that group's sources.
    """
    group_sql = f"source_no DIV {-(-COUNTS_PER_GROUP // recipe.shards)} AS group"
    grouped_df = sources_df.selectExpr(group_sql, "owed", *_SOURCE_COLUMNS)
    group_totals = sorted(aggregate(grouped_df, ["group"], "sum(owed)").collect())
    block_quotas = np.array([num_blocks for _, num_blocks in group_totals], np.int64)
    slots_per_shard = allocate_slots_evenly(block_quotas.sum(), recipe.shards)
    seed = recipe.seed
    block_length = recipe.block_length
    counts_by_group = draw_counts(block_quotas, slots_per_shard, [seed]).T
    allocations_df = create_small_dataframe(
        sources_df.sparkSession,
        zip(
            range(len(block_quotas)),
            counts_by_group,
            counts_by_group.cumsum(axis=0) - counts_by_group,
        ),
        "group bigint, counts array<bigint>, first_seats array<bigint>",
    )

    def sample_runs(group_sources: pa.Table, allocation: pa.Table) -> pa.Table:
        group_sources = group_sources.sort_by("source_no")
        group_id, counts, slot_offsets = (
            np.array(column[0].as_py()) for column in allocation.columns
        )
        sampled_counts = draw_counts(
            group_sources["owed"].to_numpy(), counts, [seed, 1 + group_id]
        )
        runs = build_runs(sampled_counts, slot_offsets)
        source_stats = group_sources.take(runs.pop("source"))
        return pa.table(runs | {name: source_stats[name] for name in _SOURCE_COLUMNS})

    def expand_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = {name: batch[name].to_numpy() for name in batch.column_names}
            yield pa.record_batch(fill_slots(runs, slots_per_shard, block_length, seed))

    runs_df = (
        grouped_df.groupBy("group")
        .cogroup(allocations_df.groupBy("group"))
        .applyInArrow(sample_runs, _RUN_SCHEMA)
    )
    chunk_exprs = (
        "seat + skip AS seat",
        "draw + skip AS draw",
        f"least(count - skip, {SLOTS_PER_RUN}) count",
    )
    return (
        runs_df.selectExpr(
            "*", f"explode(sequence(0, count - 1, {SLOTS_PER_RUN})) AS skip"
        )
        .selectExpr("shard", *chunk_exprs, *_SOURCE_COLUMNS)
        .repartition("shard", "seat")
        .mapInArrow(expand_runs, _SLOT_SCHEMA)
    )
