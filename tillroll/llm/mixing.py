"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target number of words: its weight's share of the mix, never
more than ``max_repeats`` times what it holds.  The mix is dealt in blocks of
equal length.  Blocks go to sources, and then to the shards of each source, by
highest quotients (votes over 1, 3, 5, ...), so quotas are whole numbers that
follow the targets as closely as whole blocks can.  Within a shard, documents
lie in a seeded order and the quota takes a seeded run of blocks, going round
and starting again when a shard is taken more than once.

A large source is cut into shards of about ``shard_words`` words, so no task
holds a source.  Only DataFrame functions are used.

Defined cases: a null text has no words and is never taken; a null source is a
source of its own, after all others; repeated rows count as rows of their own;
an empty table gives an empty mix; columns of the input other than doc_id, text
and source pass through ``mixed_documents`` and are ignored elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 16
SHARD_WORDS = 1 << 20


def highest_quotients(parties: DataFrame, votes: str, seats: str, within: list[str], name: str) -> DataFrame:
    """Add ``name``: the party's seats when ``seats`` go to the highest votes / (2 x seats held + 1).

    ``within`` names the columns that separate one election from another; ``id``
    must tell its parties apart.  With n parties and V votes, a divisor of
    V / (seats - n/2) hands out no more than all seats and V / (seats + n/2) no
    fewer, so only the few quotients between the two have to be ranked.
    """
    everyone = Window.partitionBy(*within)
    total, n = F.sum(votes).over(everyone), F.count(F.lit(1)).over(everyone)
    held = lambda house: F.floor(F.col(votes) * F.greatest(house, F.lit(0)) / F.greatest(total, F.lit(1e-9)) + 0.5)
    bounded = parties.withColumns({"_sure": held(F.col(seats) - n / 2), "_most": held(F.col(seats) + n / 2)})
    contested = (
        bounded.withColumn("_open", F.col(seats) - F.sum("_sure").over(everyone))
        .where("_most > _sure")
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure"), F.col("_most") - 1)))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
        .withColumn("_place", F.row_number().over(everyone.orderBy(F.desc("_quotient"), "id", "_seat")))
        .where("_place <= _open")
        .groupBy(*[F.col(c).alias(f"_{c}") for c in [*within, "id"]])
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    same = F.lit(True)
    for c in [*within, "id"]:
        same = same & bounded[c].eqNullSafe(contested[f"_{c}"])
    return bounded.join(contested, same, "left").select(
        *parties.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias(name)
    )


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Target words per source from (source, source_size); one row per source.

    Sources take the weights in turn, in code-point order.  A target stops at
    ``max_repeats`` times the source's size and the rest is shared again by
    weight: in order of size over weight, the full sources come first, and the
    others split what these leave.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn - 1, F.lit(len(weights))) + 1))
    full = F.col("source_size") * F.lit(float(max_repeats))
    by_need = Window.orderBy(full / F.col("weight"), "id")
    every = Window.partitionBy()
    earlier = F.coalesce(F.sum(full).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    ranked = sizes.withColumns({"id": turn, "weight": weight})
    level = ranked.withColumn("_level", (F.sum("source_size").over(every) * share - earlier) / later)
    is_full = full <= F.col("_level") * F.col("weight")
    shared = level.withColumn("_shared", F.max(F.when(~is_full, F.col("_level"))).over(every))
    target = F.when(is_full, full).otherwise(F.col("_shared") * F.col("weight"))
    return shared.select("source", "source_size", "id", target.alias("target"))


def _overlap(start: Column, end: Column) -> Column:
    """Words that a document shares with the stretch [start, end) of its shard."""
    mine, upto = F.col("_from"), F.col("_from") + F.col("size")
    return F.greatest(F.least(upto, end) - F.greatest(mine, start), F.lit(0))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
    with_rows: bool = False,
) -> DataFrame:
    """doc_id, source, size, source_size, target and taken: the words the mix takes of each document.

    ``with_rows`` adds ``row``, the document's own columns.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Rows without a doc_id are spread by their text.
    columns = ["doc_id", "source", size.alias("size"), F.coalesce("doc_id", F.xxhash64("text")).alias("_key")]
    sized = docs.select(*columns).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = highest_quotients(targets.withColumn("blocks", blocks), "target", "blocks", [], "quota")
    quotas = quotas.withColumn("shards", F.ceil(F.greatest("source_size", F.lit(1)) / shard_words)).checkpoint()

    known = quotas.withColumnRenamed("source", "_source")
    placed = lambda rows: rows.join(known, rows["source"].eqNullSafe(known["_source"])).withColumns({
        "shard": F.pmod(F.xxhash64("_key", F.lit(seed)), F.col("shards")),
        "_order": F.xxhash64("_key", F.lit(seed + 1)),
    })
    shards = placed(sized).groupBy(F.col("id").alias("source_no"), F.col("shard").alias("id")).agg(
        F.sum("size").alias("words"), F.first("quota").alias("quota")
    )
    dealt = highest_quotients(shards, "words", "quota", ["source_no"], "taken_blocks").select(
        F.col("source_no").alias("_no"),
        F.col("id").alias("_shard"),
        "words",
        F.greatest(F.round(F.col("words") / block_words), F.lit(1)).cast("long").alias("held"),
        "taken_blocks",
    )
    in_order = Window.partitionBy("id", "shard").orderBy("_order", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Texts are read again rather than kept in the checkpoint.
    rows = docs.select(*columns, F.struct(*docs.columns).alias("row")) if with_rows else sized
    laid = placed(rows).withColumn("_from", before)
    laid = laid.join(dealt, (laid["id"] == dealt["_no"]) & (laid["shard"] == dealt["_shard"]))
    laid = laid.withColumn("quota_here", F.least(F.col("taken_blocks"), F.col("held") * max_repeats).cast("long"))
    laid = laid.withColumns({
        "rounds": F.expr("quota_here div held"),
        "part": F.expr("quota_here % held"),
        "first": F.pmod(F.xxhash64("id", "shard", F.lit(seed)), F.col("held")),
    })
    edge = lambda block: F.expr(f"({block}) * words div held")
    taken = (
        F.col("rounds") * F.col("size")
        + _overlap(edge("first"), edge("least(first + part, held)"))
        + _overlap(F.lit(0), edge("greatest(first + part - held, 0)"))
    )
    own = ["row"] if with_rows else []
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *own)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for each time a text is taken, the last one cut after its last word taken.

    A document taken more than once keeps its doc_id on every copy.
    """
    taken = mix(docs, **options, with_rows=True).where("taken > 0").select(F.col("size").alias("_size"), F.col("taken").alias("_taken"), "row.*")
    rest = F.col("_taken") - F.col("_copy") * F.col("_size")
    # Splitting off the first words leaves the remainder as the last part; a leading gap makes an empty first part.
    limit = (rest + 1 + F.when(F.col("text").rlike(f"^{GAP}"), 1).otherwise(0)).cast("int")
    remainder = F.element_at(F.split("text", F.lit(GAP), limit), -1)
    cut = F.rtrim(F.expr("left(text, length(text) - length(_rest))"))
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.expr("(_taken - 1) div _size"))))
    text = F.when(rest >= F.col("_size"), F.col("text")).otherwise(cut)
    return copies.withColumn("_rest", remainder).withColumn("text", text).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole corpus; how many words of each document are taken."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
