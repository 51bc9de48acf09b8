"""Reports over a catalogue of scored items and their member credits.

Members are ``(item_id, member_id, member_name, ...)`` rows (cast credits of films) and
items carry a score.  Repeated credit rows are kept throughout: they count in every total
and multiply the pair counts, so totals reflect the export as delivered.  Names are per member the
smallest non-null spelling, never a grouping key, so one member with two spellings stays
one member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators.relational import pair_members, top_k

#: Members of one item that a task pairs with as many others.
BLOCK_MEMBERS = 2_000


def summarize(df: DataFrame, col: str, prefix: str = "score") -> DataFrame:
    """Row count, non-null count, mean (double), minimum and maximum of a column; one row."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(col).alias(f"n_{prefix}d"),
                  F.avg(F.col(col).cast("double")).alias(f"avg_{prefix}"),
                  F.min(col).alias(f"min_{prefix}"), F.max(col).alias(f"max_{prefix}"))


def share_above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Percentage of all rows with ``col`` strictly above ``threshold``; nulls stay in the
    denominator, and an empty input gives null.  One row with column ``prop``."""
    return df.agg(F.try_divide(F.count_if(F.col(col) > threshold) * F.lit(100.0),
                               F.count(F.lit(1))).alias("prop"))


def flag_above_mean(df: DataFrame, col: str, flag: str = "above") -> DataFrame:
    """1 where ``col`` is strictly above the mean of its non-null values, 0 if not, null if null."""
    mean = df.agg(F.avg(col).alias("_mean"))
    return (df.crossJoin(F.broadcast(mean))
            .withColumn(flag, (F.col(col) > F.col("_mean")).cast("int")).drop("_mean"))


def member_names(members: DataFrame, member: str = "cast_id", name: str = "cast_name") -> DataFrame:
    """One name per member: the smallest non-null spelling."""
    return members.groupBy(member).agg(F.min(name).alias(name))


def member_counts(members: DataFrame, member: str = "cast_id", name: str = "cast_name") -> DataFrame:
    """Rows per member (repeats and null names included) with the member's name."""
    return members.groupBy(member).agg(F.count(F.lit(1)).alias("credit_count"), F.min(name).alias(name))


def most_active_members(members: DataFrame, k: int = 5, member: str = "cast_id",
                        name: str = "cast_name") -> DataFrame:
    """The ``k`` members with the most rows; ties to the lower id."""
    counts = member_counts(members, member, name)
    return top_k(counts, [F.col("credit_count").desc(), F.col(member).asc()], k, rank_col=None) \
        .select(member, name, "credit_count")


def frequent_members(members: DataFrame, more_than: int = 2, member: str = "cast_id") -> DataFrame:
    """Every row of members having more than ``more_than`` rows, repeats kept (a semi-join)."""
    frequent = members.groupBy(member).agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > more_than).select(member)
    return members.join(frequent, member, "left_semi")


def member_scores(members: DataFrame, items: DataFrame, item: str = "film_id",
                  item_cols=("title", "score")) -> DataFrame:
    """Each member row with its item's columns; rows of missing items drop (inner join)."""
    return members.join(items.select(item, *item_cols), item, "inner")


def top_rated_members(members: DataFrame, items: DataFrame, score_above: float = 50,
                      more_than: int = 2, k: int = 10, member: str = "cast_id",
                      name: str = "cast_name", item: str = "film_id", score: str = "score") -> DataFrame:
    """Mean item score above ``score_above`` for members with more than ``more_than`` rows.

    Qualification counts all of a member's rows whatever the scores; the mean covers only
    joined rows with a high score, so a repeated row counts twice.  Top ``k`` by mean,
    then name (nulls last), then id.
    """
    counts = member_counts(members, member, name).filter(F.col("credit_count") > more_than)
    high = (members.select(item, member)
            .join(items.select(item, score).filter(F.col(score) > score_above), item)
            .groupBy(member).agg(F.avg(F.col(score).cast("double")).alias("avg_score")))
    joined = high.join(counts.select(member, name), member)
    order = [F.col("avg_score").desc(), F.col(name).asc_nulls_last(), F.col(member).asc()]
    return top_k(joined, order, k, rank_col=None).select(member, name, "avg_score")


def _member_pairs(counted: DataFrame, item: str, member: str) -> DataFrame:
    """Every two members of an item, the lower id first, with ``n``: the product of their row counts.

    ``counted`` has one row per item and member with the count ``_m``; its other columns are kept.
    The pairs of an item grow with the square of its members, so a large item is cut into blocks
    of members, and every two blocks meet in a task of their own.
    """
    large = (counted.groupBy(item).agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("_blocks"))
             .filter("_blocks > 1"))
    blocks = F.coalesce("_blocks", F.lit(1))
    placed = (counted.join(large, item, "left").withColumn("_all", F.sequence(F.lit(0), blocks - 1))
              .withColumn("_own", F.pmod(F.xxhash64(member), blocks).cast("int")).drop("_blocks"))
    a = placed.withColumnsRenamed({member: "cast_a", "_own": "_block_a"}).withColumn("_block_b", F.explode("_all")).drop("_all")
    b = placed.select(item, F.col(member).alias("cast_b"), F.col("_m").alias("_n"), F.col("_own").alias("_block_b"),
                      F.explode("_all").alias("_block_a"))
    # The number of tasks is given, as the few bytes of a large item stand for much work.
    tasks, key = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions")), [item, "_block_a", "_block_b"]
    return (a.repartition(tasks, *key).join(b.repartition(tasks, *key), key).filter("cast_a < cast_b")
            .withColumn("n", F.col("_m") * F.col("_n")).drop("_m", "_n", "_block_a", "_block_b"))


def _counted(members: DataFrame, item: str, member: str) -> DataFrame:
    return members.groupBy(item, member).agg(F.count(F.lit(1)).alias("_m"))


def cooccurring_pairs(members: DataFrame, item: str = "film_id", member: str = "cast_id") -> DataFrame:
    """Every two rows of the same item with a.member < b.member; repeats multiply the bag."""
    return (_member_pairs(_counted(members, item, member), item, member)
            .select(item, "cast_a", "cast_b", F.explode(F.sequence(F.lit(1), "n")).alias("n")).drop("n"))


def strong_collaborations(members: DataFrame, items: DataFrame, more_than: int = 2,
                          avg_above: float = 40, item: str = "film_id", member: str = "cast_id",
                          score: str = "score") -> DataFrame:
    """Member pairs sharing more than ``more_than`` joined row pairs with mean score above ``avg_above``.

    Repeated credit rows multiply the pair count.  Rows are first collapsed to
    (item, member, multiplicity) so a pair's weight is the product of multiplicities:
    the same counts and means as joining raw rows, with fewer rows in the self-join.
    No pair of a member can count more than the member's rows, each times the most rows that anyone has
    in that item; members for whom that is too few are left out before pairs are made
    (as in Apriori; Agrawal and Srikant, 1994).
    Columns: cast_a, cast_b, item_count, avg_score.
    """
    scored = _counted(members, item, member).join(items.select(item, score), item)
    repeated = scored.groupBy(item).agg(F.max("_m").alias("_most")).filter("_most > 1")
    most = F.sum(F.col("_m") * F.coalesce("_most", F.lit(1)))
    able = scored.join(repeated, item, "left").groupBy(member).agg(most.alias("_n")).filter(F.col("_n") > more_than)
    pairs = _member_pairs(scored.join(able.select(member), member, "left_semi"), item, member)
    s = F.col(score).cast("double")
    agg = pairs.groupBy("cast_a", "cast_b").agg(
        F.sum("n").alias("item_count"),
        F.sum(F.when(s.isNotNull(), F.col("n") * s)).alias("_sw"),
        F.sum(F.when(s.isNotNull(), F.col("n"))).alias("_w"))
    return (agg.withColumn("avg_score", F.col("_sw") / F.col("_w"))
            .filter((F.col("item_count") > more_than) & (F.col("avg_score") > avg_above))
            .select("cast_a", "cast_b", F.col("item_count").cast("bigint"), "avg_score"))


def incident_pairs(pairs: DataFrame, a: str = "cast_a", b: str = "cast_b",
                   member: str = "cast_id") -> DataFrame:
    """Each pair attached to both of its members: the disjunctive join `id = a OR id = b`
    rewritten as an explode of the two ends, so no nested-loop join is planned."""
    return pairs.select(F.explode(F.array(F.col(a), F.col(b))).alias(member), a, b, "avg_score")


def best_collaborators(pairs: DataFrame, members: DataFrame, k: int = 5, member: str = "cast_id",
                       name: str = "cast_name") -> DataFrame:
    """Members ranked by the unweighted mean of their pairs' mean scores, top ``k``."""
    per_member = incident_pairs(pairs, member=member).groupBy(member) \
        .agg(F.avg("avg_score").alias("collaboration_score"))
    named = per_member.join(member_names(members, member, name), member, "left")
    order = [F.col("collaboration_score").desc(), F.col(name).asc_nulls_last(), F.col(member).asc()]
    return top_k(named, order, k, rank_col=None).select(member, name, "collaboration_score")


def collaborating_members(pairs: DataFrame, member: str = "cast_id") -> DataFrame:
    """Distinct members on either side of a pair."""
    return pair_members(pairs, "cast_a", "cast_b", member)


def top_ratio(df: DataFrame, key: str, num: str, den: str, min_num: float, min_den: float,
              k: int = 20, ratio: str = "ratio") -> DataFrame:
    """Keys ranked by sum(num) / sum(den) over rows with num >= min_num and den >= min_den.

    A ratio of sums, not a mean of ratios; a null in either field fails the filter.
    Ordered by ratio descending, then key; top ``k``.
    """
    kept = df.filter((F.col(num) >= min_num) & (F.col(den) >= min_den))
    sums = kept.groupBy(key).agg(F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias(ratio))
    return top_k(sums, [F.col(ratio).desc(), F.col(key).asc()], k, rank_col=None)
