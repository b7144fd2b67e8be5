"""Mix sources to target weights, in built-in functions.

A source's weight is its share of all tokens raised to an exponent between 0 and 1, then
normalised: 1 keeps the natural mix and 0 makes all sources equal. The exponent is found by
bisection: the flattest mix in which no document is repeated more often than a limit
allows, or the one whose weights have a given entropy.

The weights are realised by blocks. A hash deals each source's documents into BLOCKS
blocks; a source passes over all of them as often as its weight says, each pass in an order
of its own, and the last pass ends when the token budget is reached. Without a budget, the
least one is taken at which every document is drawn at least once, so none is lost.

Null sources are one source. Null and empty texts have no tokens and go with their block.
An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents
from courtline.session import run_dir

BLOCKS = 256
MAX_REPEATS = 2.0
#: Bisection steps answered by one pass over the sources, and the number of such passes.
HALVINGS, ROUNDS = 6, 4


def token_count(text: Column) -> Column:
    """Words of a text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def block_of(doc_id: Column, seed: int) -> Column:
    """The block that a document is dealt to."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def find_exponent(sources: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """Bisect for the exponent over (source, tokens) rows.

    With ``entropy`` (in nats): the largest exponent whose weights reach it, or 0 if none
    does. Otherwise the smallest at which the most repeated source is drawn at most
    ``max_repeats`` times as often as the least repeated one.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    shares = sources.where("tokens > 0").select((F.col("tokens") / F.lit(total)).alias("share"))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        steps = 1 << HALVINGS
        tried = [low + (high - low) * i / steps for i in range(steps + 1)]
        power = F.pow("share", F.col("exponent"))
        found = (shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
                 .groupBy("exponent").agg(
                     F.sum(power).alias("norm"), F.sum(power * F.log("share")).alias("moment"),
                     (F.max(power / F.col("share")) / F.min(power / F.col("share"))).alias("repeats"))
                 .select("exponent", "repeats", (F.log("norm") - F.col("exponent") * F.col("moment") / F.col("norm"))
                         .alias("entropy")).orderBy("exponent").collect())
        # Both entropy and repeats fall as the exponent rises: find the step where the answer turns.
        flat = [r["entropy"] >= entropy if entropy is not None else r["repeats"] > max_repeats for r in found]
        turn = max((i for i, yes in enumerate(flat) if yes), default=-1)
        if turn < 0:
            return low
        if turn == steps:
            return high
        low, high = tried[turn], tried[turn + 1]
    return low if entropy is not None else high


def mixing_plan(blocks: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: float | None = None, seed: int = 1) -> DataFrame:
    """(source_key, block, pass, position) of every drawn block, from (source_key, block, tokens).

    ``position`` is the block's place in the pass over its source. The plan has at most
    BLOCKS rows for each source and pass.
    """
    sources = blocks.groupBy("source_key").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sources, max_repeats, entropy)
    weighted = sources.withColumn("wanted", F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
                                  .otherwise(0.0))
    norm, least = weighted.agg(F.sum("wanted"), F.max(F.when(F.col("wanted") > 0, F.col("tokens") / F.col("wanted")))).first()
    scale = (budget / norm if budget is not None else least) if norm else 0.0
    # Rounding must not turn one whole pass into a little less.
    passes = F.when(F.col("tokens") > 0, F.round(F.col("wanted") * F.lit(scale) / F.col("tokens"), 9)).otherwise(1.0)
    wanted = weighted.select("source_key", passes.alias("passes"), F.col("tokens").alias("source_tokens"))
    drawn = (blocks.join(wanted, "source_key")
             .select("*", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))).alias("pass"))
             .where("passes > 0"))
    order = Window.partitionBy("source_key", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    before = F.sum("tokens").over(order) - F.col("tokens") / 2
    return (drawn.withColumns({"position": F.row_number().over(order), "middle": before})
            .where(F.col("middle") <= (F.col("passes") - F.col("pass") + 1) * F.col("source_tokens"))
            .select("source_key", "block", "pass", "position"))


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: float | None = None, seed: int = 1) -> DataFrame:
    """All columns of every drawn document, then ``mix_pass`` and ``mix_position``, which replace those of a mix before.

    A document drawn in two passes has two rows. Sorting by pass, position and a hash of the
    id gives each source's training order.
    """
    spark = docs.sparkSession
    key = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    path = run_dir(spark, "source-blocks")
    (docs.groupBy(key.alias("source_key"), block_of(F.col("doc_id"), seed).alias("block"))
     .agg(F.sum(token_count(F.col("text"))).alias("tokens")).write.parquet(path))
    plan = mixing_plan(spark.read.parquet(path), max_repeats, entropy, budget, seed).select(
        F.col("source_key").alias("mix_source"), F.col("block").alias("mix_block"),
        F.col("pass").alias("mix_pass"), F.col("position").alias("mix_position"))
    match = (key == F.col("plan.mix_source")) & (block_of(F.col("doc_id"), seed) == F.col("plan.mix_block"))
    return (docs.drop("mix_pass", "mix_position").alias("docs").join(plan.alias("plan"), match)
            .select("docs.*", "plan.mix_pass", "plan.mix_position"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """The flattest mix that draws every document once or twice."""
    docs = read_documents(spark, root).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_position")
