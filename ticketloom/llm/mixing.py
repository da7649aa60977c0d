"""Mix sources to target weights as packed, sharded blocks, using only built-in Spark functions.

1. Concatenate each source's documents in a pseudorandom order and split them into blocks.
2. Sample each shard's block count per source. Sampling is multinomial, conditioned on every
   source's total, so shard composition varies randomly while the overall mix meets its targets.
3. Map each source's slots, numbered across shards, through a pseudorandom permutation of its
   blocks, with a new permutation per epoch. No block repeats until all have been used.
4. Join the slots to the blocks by index.

Planning uses only word counts; texts are joined in the last step. Running totals within a source
are computed over ranges, so a source can be of any size. Nothing is collected, and the result is
independent of partitioning: the same rows and seed produce the same mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.rows import distinct_rows, row_key
from ticketloom.operators.ordered import scan, scan_in_ranges, sum_after, sum_before
from ticketloom.operators.skew import skew_join
from ticketloom.session import get_shuffle_partitions
from ticketloom.sources.scratch import Scratch, materialize

WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITH_TRAILING_WHITESPACE = WORD + r"[\x20\x09-\x0D]*"

_SWAP_ROUNDS = 24
_DRAWS_PER_RUN = 256


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. In its DataFrames, `source` is a struct with one nullable `name` field.

    Attributes:
        sources: One row per source, with `source_size` and `target` in words.
        placed: One row per input row, with a `row` number, `key`, `source`, and `size` and
            `offset` in words.
        slots: One row per `shard` and `slot`, with the assigned `source`, `epoch` and `block`, and
            the word count in `words`.
    """

    documents: DataFrame
    id_column: str
    text_column: str
    block_words: int
    sources: DataFrame
    placed: DataFrame
    slots: DataFrame

    def spans(self) -> DataFrame:
        """Return each slot's word spans: document `row` and `key`, `first_word` and `taken`."""
        block_size = self.block_words
        block_ids = F.expr(
            f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
        )
        document_blocks = self.placed.where("size > 0").withColumn(
            "block", F.explode(block_ids)
        )
        offset = F.col("offset")
        block_start = F.col("block") * block_size
        start = F.greatest(offset, block_start)
        end = F.least(offset + F.col("size"), block_start + F.col("words"))
        return (
            document_blocks.join(self.slots, ["source", "block"])
            .withColumns({"first_word": start - offset, "taken": end - start})
            .where("taken > 0")
        )

    def usage(self) -> DataFrame:
        """Return each input row's id, `size`, `source_size`, `target` and `taken`.

        `taken` is the number of words sampled from the row, including repeats across epochs.
        """
        sampled_counts = self.spans().groupBy("row").agg(F.sum("taken").alias("taken"))
        with_targets = skew_join(self.placed, self.sources, ["source"], ["row"])
        return with_targets.join(sampled_counts, "row", "left").select(
            F.col("key.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def passages(self) -> DataFrame:
        """Return the mix as documents, with one row for each epoch that samples an input row.

        Fully sampled texts are unchanged. In a source's final, partial epoch, a text that crosses
        the boundary of a sampled block keeps only the sampled words.
        """
        tokens = F.flatten(
            F.transform(
                self._runs(_WORD_WITH_TRAILING_WHITESPACE), lambda span: span["tokens"]
            )
        )
        is_complete = F.expr(
            "aggregate(spans.taken, 0L, (total, taken) -> total + taken) = size"
        )
        sampled_text = F.when(is_complete, self._text).otherwise(
            F.array_join(tokens, "")
        )
        passage = F.col("row").withField(self.text_column, sampled_text).alias("row")
        return self._spans_with_rows().select(passage).select("row.*")

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: `shard`, `slot`, `source` and the words in `tokens`.

        All blocks are full length, except those at the end of an epoch or of a source's quota.
        """
        spans = self._spans_with_rows().select(
            "source", "offset", F.inline(self._runs(WORD))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
        by_slot = spans.groupBy("shard", "slot", F.col("source.name").alias("source"))
        return by_slot.agg(F.flatten(sorted_spans["tokens"]).alias("tokens"))

    @property
    def _text(self) -> Column:
        return F.col("row")[self.text_column]

    def _spans_with_rows(self) -> DataFrame:
        span = F.struct("first_word", "taken", "shard", "slot")
        grouped_spans = materialize(
            self.spans()
            .groupBy("key", "source", "offset", "size", "epoch")
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )
        unique_rows = distinct_rows(self.documents, self.id_column)
        return skew_join(grouped_spans, unique_rows, ["key"], ["offset"], "inner")

    def _runs(self, pattern: str) -> Column:
        """Add `tokens` to each of the `spans`. The outer transform tokenizes the text only once."""

        def slice_spans(words: Column) -> Column:
            def add_tokens(span: Column) -> Column:
                tokens = F.slice(words, span["first_word"] + 1, span["taken"])
                return span.withField("tokens", tokens)

            return F.transform("spans", add_tokens)

        return F.transform(
            F.array(F.regexp_extract_all(self._text, F.lit(pattern), 0)), slice_spans
        )[0]


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_words: int = 2_048,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, allocated to sources by weight.

    `weights` must contain the source column and `weight`. Each source is capped at `max_epochs`
    times its size, and any shortfall is redistributed to the others by weight. Each source
    contributes its target, rounded to a whole word, and no word is sampled more than `max_epochs`
    times.

    A null source is treated as a regular source. Sources without a positive weight and null or
    empty texts contribute nothing. Rows with null or duplicate ids are counted separately.
    Other columns can have any name and are preserved in `MixPlan.passages`.
    """
    spark = documents.sparkSession
    source = F.struct(F.col(source_column).alias("name")).alias("source")
    size = F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD)).cast("long")
    doc_sizes = documents.select(
        row_key(documents, id_column).alias("key"), source, size.alias("size")
    )
    sort_keys = {
        "luck": F.xxhash64("key", F.lit(seed)),
        "row": F.monotonically_increasing_id(),
    }
    with Scratch(spark, "mixing") as scratch:
        doc_sizes, metrics = scratch.keep_measured(
            doc_sizes.withColumns(sort_keys), words=F.sum("size")
        )
        offset = sum_before(F.col("size"))
        num_ranges = get_shuffle_partitions(spark)
        doc_offsets = scan_in_ranges(
            doc_sizes, ["source"], ["luck", "key", "row"], num_ranges, offset=offset
        )
        doc_offsets = materialize(doc_offsets.drop("luck"))
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(source).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        source_weights = scratch.keep(
            source_sizes.join(source_weights, "source", "left")
        )
        sources = materialize(
            _allocate_source_targets(
                source_weights, budget * (metrics["words"] or 0), max_epochs
            )
        )
        slots = materialize(
            _assign_blocks_to_slots(sources, block_words, shard_blocks, seed, scratch)
        )
    return MixPlan(
        documents, id_column, text_column, block_words, sources, doc_offsets, slots
    )


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights by cycling through `pattern` over sources in ascending order, nulls last."""
    sources = documents.select(F.col(source_column).alias("name")).distinct()
    sources = sources.withColumn("is_null", F.col("name").isNull())
    indexed = _global_scan(
        materialize(sources), ["is_null", "name"], before=sum_before(F.lit(1))
    )
    weight = F.get(
        F.lit(list(map(float, pattern))), (F.col("before") % len(pattern)).cast("int")
    )
    return indexed.select(F.col("name").alias(source_column), weight.alias("weight"))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of `0 .. size - 1` determined by `key`.

    Uses the swap-or-not shuffle: each round pairs indices around a random pivot and swaps each
    pair with probability 1/2.
    """

    def swap_or_not(position: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), size) - position, size)
        return F.when(
            F.xxhash64(key, round_index, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.lit(list(range(_SWAP_ROUNDS))), index.cast("long"), swap_or_not
    )


def _allocate_source_targets(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling and return `(source, source_size, target)`.

    Sources are exhausted in order of capacity per unit weight. Assuming that all earlier sources
    are exhausted gives a candidate level (words per unit weight) for the remaining ones. The
    highest candidate is the true level.
    """
    active = sources.where("weight > 0").withColumn(
        "supply", F.col("source_size") * max_epochs
    )
    active = active.withColumn("depth", F.col("supply") / F.col("weight"))
    running_sums = {
        "dry": sum_before(F.col("supply")),
        "later": sum_after(F.col("weight")),
    }
    levels = (word_budget - F.col("dry")) / (F.col("weight") + F.col("later"))
    level = (
        _global_scan(active, ["depth", "source"], **running_sums)
        .agg(F.max(levels))
        .scalar()
    )
    target = F.least(F.col("source_size") * max_epochs, F.col("weight") * level)
    target = F.when(F.col("weight") > 0, target).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def _assign_blocks_to_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int, scratch: Scratch
) -> DataFrame:
    def block_count_sql(words_sql: str) -> str:
        return f"(({words_sql}) + {block_words - 1}) DIV {block_words}"

    quotas = sources.selectExpr("*", "bigint(round(target)) AS quota").where(
        "quota > 0"
    )
    quotas = quotas.selectExpr(
        "*",
        f"{block_count_sql('source_size')} AS blocks",
        f"quota DIV source_size * blocks + {block_count_sql('quota % source_size')} AS draws",
    )
    with_offsets = _global_scan(
        quotas, ["source"], first_ticket=sum_before(F.col("draws"))
    )
    quotas, metrics = scratch.keep_measured(with_offsets, draws=F.sum("draws"))
    total_draws = metrics["draws"] or 1
    counts = scratch.keep(_sample_shard_counts(quotas, total_draws, shard_blocks, seed))

    num_ranges = get_shuffle_partitions(sources.sparkSession)
    counts = scan_in_ranges(
        counts, ["source"], ["shard"], num_ranges, before=sum_before(F.col("n"))
    )
    draws = (
        skew_join(counts, quotas, ["source"], ["shard"])
        .selectExpr("*", "explode(sequence(0, n - 1)) AS nth")
        .selectExpr(
            "*", "(before + nth) DIV blocks AS epoch", "(before + nth) % blocks AS turn"
        )
    )
    shard_size = F.least(
        F.lit(shard_blocks), total_draws - F.col("shard") * shard_blocks
    )
    slot = permute(
        F.col("first_slot") + F.col("nth"), shard_size, F.xxhash64("shard", F.lit(seed))
    )
    # Keep a source's partial block last, so each draw's word offset is a multiple of the block size.
    draw_index = F.col("turn")
    full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted_block = permute(
        draw_index, full_blocks, F.xxhash64("source", "epoch", F.lit(seed))
    )
    epoch_words = F.expr("least(source_size, quota - epoch * source_size)")
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source",
        "epoch",
        F.when(draw_index < full_blocks, permuted_block)
        .otherwise(draw_index)
        .alias("block"),
        F.least(F.lit(block_words), epoch_words - draw_index * block_words).alias(
            "words"
        ),
    )


def _sample_shard_counts(
    quotas: DataFrame, total_draws: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample draws into shards without replacement and return `(shard, source, n, first_slot)`."""
    batches = quotas.selectExpr(
        "*", f"explode(sequence(0, draws - 1, {_DRAWS_PER_RUN})) AS run"
    )
    draws = batches.repartition(
        get_shuffle_partitions(quotas.sparkSession), "source", "run"
    ).selectExpr(
        "source",
        "first_ticket",
        f"explode(sequence(run, least(run + {_DRAWS_PER_RUN}, draws) - 1)) AS nth",
    )
    position = permute(
        F.col("first_ticket") + F.col("nth"), F.lit(total_draws), F.lit(seed)
    )
    shard = F.call_function("div", position, F.lit(shard_blocks)).alias("shard")
    counts = draws.groupBy(shard, "source").agg(F.count("*").alias("n"))
    running_total = F.sum("n").over(Window.partitionBy("shard").orderBy("source"))
    return counts.withColumn("first_slot", running_total - F.col("n"))


def _global_scan(rows: DataFrame, order_by: Sequence[str], **aggregations) -> DataFrame:
    return scan(
        rows.withColumn("_all", F.lit(0)), ["_all"], order_by, **aggregations
    ).drop("_all")
