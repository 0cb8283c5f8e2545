"""Item-to-item Pearson similarity over co-raters, and neighbour lists.

Two businesses meet in the ratings of every user who rated both, so a user
with many ratings makes a number of pairs that grows with its square, most of
which no other user shares.  Those pairs are never shuffled or written.
Businesses are dealt into blocks by a hash of their id, and each user's
ratings go, block by block, to the tasks that sum the pairs of two blocks.
A task makes the pairs of its blocks, sums them, and passes on the sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import rank_key

# Most ratings of one user that are kept together in one block, give or take hashing.
DEFAULT_CHUNK_SIZE = 2048
# Target number of co-rated pairs that one task makes and sums.
PAIRS_PER_TASK = 500_000
# Pairs of blocks per task: enough of them level out the tasks.
BLOCK_PAIRS_PER_TASK = 8


def co_rated_pairs(r: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """A row for each user and unordered pair of businesses that the user rated.

    ``r`` has one row per user and business.  Its other columns come back in
    the structs ``left`` and ``right``, one for each business, in no particular
    order but the same for all users.  All rows of a pair lie in the same task,
    so grouping by the blocks ``_a`` and ``_b`` and both ids needs no shuffle.
    """
    degrees = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs, most = degrees.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.max("n")).first()
    tasks = max(int(r.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((pairs or 0) / PAIRS_PER_TASK))
    blocks = max(math.ceil(math.sqrt(2 * BLOCK_PAIRS_PER_TASK * tasks)), math.ceil((most or 0) / chunk_size))
    rating = F.struct(*[c for c in r.columns if c != "user_id"])
    lists = (
        r.where(F.col("business_id").isNotNull())
        .groupBy("user_id", F.pmod(F.xxhash64("business_id"), F.lit(blocks)).cast("int").alias("_a"))
        .agg(F.collect_list(rating).alias("_lefts"))
    )
    others = lists.select("user_id", F.col("_a").alias("_b"), F.col("_lefts").alias("_rights"))
    same = F.col("_a") == F.col("_b")
    return (
        lists.join(others, "user_id")
        .where((F.col("_a") < F.col("_b")) | (same & (F.size("_lefts") > 1)))
        .select("_a", "_b", "_lefts", "_rights")
        .repartition(tasks, "_a", "_b")
        .select("_a", "_b", "_rights", F.explode("_lefts").alias("left"))
        .select("_a", "_b", "left", F.explode("_rights").alias("right"))
        .where(~same | (F.col("left.business_id") < F.col("right.business_id")))
    )


def co_rating_sums(
    r: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE, weight: str | None = None, min_corated: int = 1
) -> DataFrame:
    """For each business pair i < j with ``min_corated`` co-raters: n and the five Pearson sums.

    With ``weight`` (a column holding each rating's inclusion probability),
    every pair also counts with weight 1/(q_i·q_j): ``n_hat`` and the sums
    then estimate the sums over all ratings from a sample.
    """
    pairs = co_rated_pairs(r.select("user_id", "business_id", "stars", *([weight] if weight else [])), chunk_size)
    x, y = F.col("left.stars"), F.col("right.stars")
    pw = 1 / (F.col(f"left.{weight}") * F.col(f"right.{weight}")) if weight else None

    def total(value: F.Column) -> F.Column:
        return F.sum(value if pw is None else pw * value)

    sums = pairs.groupBy(
        "_a", "_b", F.col("left.business_id").alias("_i"), F.col("right.business_id").alias("_j")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        *([F.sum(pw).alias("n_hat")] if weight else []),
        total(x).alias("sx"),
        total(y).alias("sy"),
        total(x * y).alias("sxy"),
        total(x * x).alias("sxx"),
        total(y * y).alias("syy"),
    )
    ordered = F.col("_i") < F.col("_j")
    return sums.where(F.col("n") >= min_corated).select(
        F.least("_i", "_j").alias("business_i"),
        F.greatest("_i", "_j").alias("business_j"),
        "n",
        *(["n_hat"] if weight else []),
        F.when(ordered, F.col("sx")).otherwise(F.col("sy")).alias("sx"),
        F.when(ordered, F.col("sy")).otherwise(F.col("sx")).alias("sy"),
        "sxy",
        F.when(ordered, F.col("sxx")).otherwise(F.col("syy")).alias("sxx"),
        F.when(ordered, F.col("syy")).otherwise(F.col("sxx")).alias("syy"),
    )


def pearson_from_sums(sums: DataFrame, min_corated: int = 2, count: str = "n") -> DataFrame:
    """w = (n·Σxy − ΣxΣy) / sqrt((n·Σx² − (Σx)²)(n·Σy² − (Σy)²)).

    Pairs with fewer than ``min_corated`` co-raters or a zero variance on
    either side get no row (and raise no error).  w is clamped to [-1, 1]
    against rounding noise.
    """
    n = F.col(count).cast("double")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    w = cov / F.sqrt(vx * vy)
    noise = 1e-12  # sums of equal fractional ratings may differ from a zero variance by rounding
    return (
        sums.where((F.col("n") >= min_corated) & (vx > noise * n * F.col("sxx")) & (vy > noise * n * F.col("syy")))
        .select(
            "business_i",
            "business_j",
            F.least(F.lit(1.0), F.greatest(F.lit(-1.0), w)).alias("w"),
            F.round(F.col(count)).cast("bigint").alias("n"),
        )
    )


def item_pearson_similarity(
    r: DataFrame, min_corated: int = 2, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """(business_i, business_j, w, n) for every co-rated pair with i < j in byte order."""
    return pearson_from_sums(co_rating_sums(r, chunk_size, min_corated=min_corated), min_corated)


def similarity_matrix(pairs: DataFrame) -> DataFrame:
    """Both directions of each pair: (business_id, neighbour_id, w, n), symmetric."""
    return pairs.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("business_i").alias("business_id"),
                    F.col("business_j").alias("neighbour_id"),
                    "w",
                    "n",
                ),
                F.struct(
                    F.col("business_j").alias("business_id"),
                    F.col("business_i").alias("neighbour_id"),
                    "w",
                    "n",
                ),
            )
        )
    )


def neighbours_top_k(matrix: DataFrame, k: int = 50) -> DataFrame:
    """Each business's k most similar neighbours, ranked 1..k.

    Ordered by w rounded to 9 decimals, descending, ties to the smaller id.
    ``row_number() <= k`` lets Spark run a partial group limit before the
    shuffle, so at most k rows per business leave each task.
    """
    win = Window.partitionBy("business_id").orderBy(
        rank_key("w").desc(), F.col("neighbour_id").asc()
    )
    return (
        matrix.withColumn("rank", F.row_number().over(win))
        .where(F.col("rank") <= k)
        .select("business_id", F.col("rank").cast("int"), "neighbour_id", "w", "n")
    )
