"""Mix sources by temperature: flatten their token shares until a limit binds, then deal out blocks.

A source with the share p of all tokens gets a weight in proportion to p ** exponent.  At 1 the mix is
the corpus as it is; lower exponents favour small sources.  The exponent is the lowest one that keeps
within the repetition limit and the target entropy.  Each source is then read in epochs: whole passes
over its blocks, each in a new order, and a last one that stops when the source's budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwerk.llm.store import stored, table

#: Exponents tried at once; each round narrows the range to one gap between two of them.
STEPS, ROUNDS = 32, 5
#: Tokens of a block, the unit in which sources are dealt out, and the fewest blocks per source.
BLOCK_TOKENS, LEAST_BLOCKS = 1_000_000, 64
MAX_REPEATS = 2.0


def token_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words between ASCII white space; null texts have none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0))
                       .cast("long").alias("tokens"))


def find_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None) -> float:
    """The lowest exponent in 0 to 1 that meets both limits; `sources` has the tokens of each source.

    If the largest source is read once, no other may be read more than `max_repeats` times.  The
    entropy of the weights, in bits, may not exceed `max_entropy`; where even the corpus as it is
    exceeds it, the exponent is 1.  Both fall as the exponent rises, so the range is narrowed by section.
    """
    low, high = 0.0, 1.0
    sizes = sources.where("tokens > 0").select(F.log("tokens").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0]
    if largest is None:
        return 1.0
    for _ in range(ROUNDS):
        step = (high - low) / STEPS
        tried = sizes.withColumn("exponent", F.explode(F.sequence(F.lit(0), F.lit(STEPS)))).withColumn(
            "exponent", F.lit(low) + F.col("exponent") * step)
        scaled = F.col("exponent") * (F.col("size") - largest)
        mixes = tried.groupBy("exponent").agg(
            F.max((F.col("exponent") - 1) * (F.col("size") - largest)).alias("repeats"),
            ((F.log(F.sum(F.exp(scaled))) - F.sum(scaled * F.exp(scaled)) / F.sum(F.exp(scaled))) / F.log(F.lit(2.0)))
            .alias("entropy"))
        meets = F.exp("repeats") <= max_repeats * (1 + 1e-12)
        if max_entropy is not None:
            meets &= F.col("entropy") <= max_entropy
        lowest = mixes.where(meets).agg(F.min("exponent")).first()[0]
        if lowest is None:
            return 1.0
        low, high = max(lowest - step, 0.0), lowest
        if high == 0:
            break
    return high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None,
                seed: int = 0, budget: int | None = None) -> DataFrame:
    """One row for each time a document is read: doc_id, source, epoch, block, position and weight.

    `weight` is the source's share of the mix and `position` (0 to 1) orders the rows so that all sources run
    out together.  Without a `budget` of tokens, the mix is the smallest that reads every source whole, so no
    document is lost.  With one, each source gets its weight's share of it: a smaller budget leaves out blocks of
    sources, a larger one repeats them.
    A null source is a source of its own, one without words is read once, and each ends at a whole block.
    """
    counted = stored(token_counts(docs), "token-counts")
    sources = stored(counted.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    exponent = find_exponent(sources, max_repeats, max_entropy)
    totals = sources.agg(F.max("tokens").alias("largest"),
                         F.sum(F.pow(F.greatest("tokens", F.lit(1)), F.lit(exponent))).alias("all")).first()
    largest = max(totals.largest or 1, 1)
    size = F.greatest("tokens", F.lit(1)).cast("double")
    # How often the largest source is read.
    scale = 1.0 if budget is None else budget * largest ** (exponent - 1) / (totals["all"] or 1)
    plan = sources.select(
        F.col("source").alias("mixed"), F.pow(size, F.lit(exponent)).alias("share"),
        F.when(F.col("tokens") > 0, F.pow(size / largest, F.lit(exponent - 1)) * scale).otherwise(1.0).alias("epochs"),
        F.greatest(F.ceil(size / BLOCK_TOKENS), F.lit(LEAST_BLOCKS)).alias("blocks")).select(
        "mixed", (F.col("share") / totals["all"]).alias("weight"), "epochs", "blocks")
    dealt = counted.join(plan, F.col("source").eqNullSafe(F.col("mixed"))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks"))
    blocks = dealt.groupBy("mixed", "block").agg(F.sum("tokens").alias("tokens"), F.first("epochs").alias("epochs"))
    passes = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("epochs") - 1e-9).cast("int") - 1)))
    order = Window.partitionBy("mixed", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed + 1)), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.greatest(F.sum("tokens").over(Window.partitionBy("mixed", "epoch")), F.lit(1))
    read = passes.withColumn("at", F.col("epoch") + before / whole).where(
        (F.col("epoch") == 0) & (F.col("epochs") >= 1) | (F.col("at") < F.col("epochs") - 1e-9)).select(
        "mixed", F.col("block").alias("dealt"), "epoch", (F.col("at") / F.col("epochs")).alias("position"))
    return dealt.drop("mixed").join(read, F.col("source").eqNullSafe(F.col("mixed")) & (F.col("block") == F.col("dealt"))
                                    ).select("doc_id", "source", "epoch", "block", "position", "weight")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as a mix in which small sources are read up to twice."""
    return mix_sources(table(spark, data_dir, "documents"))
