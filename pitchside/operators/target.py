"""Reports over the warehouse table of club statistics.

ID 0 marks unregistered clubs and holds about a tenth of the rows, and any
club could be hot, so per-club choices are grouped aggregations (a max over
a struct of the ordering keys) rather than windows: partial aggregation
shrinks a hot club before the shuffle instead of sorting it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.text import clean_code
from pitchside.schema import COUNT_COLUMNS, TARGET_VALUE_COLUMNS

NUMERIC_TIE_KEYS = ("matches_played", "won", "drawn", "lost", "possession", "passing_accuracy")


def registered(target: DataFrame) -> DataFrame:
    """Rows of registered clubs: id neither null nor 0."""
    return target.where(F.col("id").isNotNull() & (F.col("id") != 0))


def valid_percent(c: str | Column) -> Column:
    """Non-null, not NaN and within 0 to 100 inclusive."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~F.isnan(x) & (x >= 0) & (x <= 100)


def pick_latest(rows: DataFrame, group: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Per ``group``, the row with the greatest ``order`` keys, then the
    greatest numeric values (null lowest, NaN highest), then the smallest
    club and nationality (null last). Rows still tied are identical.

    Two grouped aggregations: the first settles the text tie-break among
    rows equal in every ordering key, the second takes the max over the
    ordering keys. Both combine partially before shuffling.
    """
    keys = list(dict.fromkeys([*group, *order, *NUMERIC_TIE_KEYS]))
    text_choice = F.min(
        F.struct(
            F.col("club").isNull().alias("club_null"),
            F.col("club").alias("club"),
            F.col("nationality").isNull().alias("nat_null"),
            F.col("nationality").alias("nationality"),
        )
    ).alias("t")
    stage1 = rows.groupBy(*keys).agg(text_choice)
    ordered = [c for c in keys if c not in group]
    best = F.max(F.struct(*[F.col(c) for c in ordered], F.col("t"))).alias("b")
    stage2 = stage1.groupBy(*group).agg(best)
    return stage2.select(
        *group,
        *[F.col(f"b.{c}").alias(c) for c in ordered],
        F.col("b.t.club").alias("club"),
        F.col("b.t.nationality").alias("nationality"),
    )


def latest_stats_per_club(target: DataFrame) -> DataFrame:
    """Current statistics per registered club: its most recently loaded row."""
    picked = pick_latest(registered(target), ("id",), ("loaded_at", "load_id"))
    return picked.select(*TARGET_VALUE_COLUMNS, "load_id", "loaded_at")


def dedupe_target_rows(target: DataFrame) -> DataFrame:
    """One row per distinct nine-value combination with its number of copies
    and first and last load time. Grouping treats null as equal to null and
    NaN as equal to NaN."""
    return target.groupBy(*TARGET_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def nationality_codes(target: DataFrame) -> DataFrame:
    """Each raw nationality value (null included), its cleaned code and row count."""
    return (
        target.groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("nationality", clean_code("nationality").alias("cleaned"), "n_rows")
    )


def with_code(df: DataFrame) -> DataFrame:
    return df.withColumn("code", clean_code("nationality"))


def nationality_summary(target: DataFrame) -> DataFrame:
    """Per cleaned nationality: registered clubs and their current averages."""
    latest = with_code(latest_stats_per_club(target))
    both = F.col("won").isNotNull() & F.col("matches_played").isNotNull()
    won_sum = F.sum(F.when(both, F.col("won")))
    mp_sum = F.sum(F.when(both, F.col("matches_played")))
    return latest.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_clubs"),
        F.sum("matches_played").cast("bigint").alias("matches"),
        F.avg(F.when(valid_percent("possession"), F.col("possession"))).alias("avg_possession"),
        F.avg(F.when(valid_percent("passing_accuracy"), F.col("passing_accuracy"))).alias("avg_passing"),
        F.when(mp_sum != 0, won_sum / mp_sum).alias("win_share"),
    )


def top_clubs_by_points(target: DataFrame, n: int = 20) -> DataFrame:
    """League ranking of current rows by 3 points a win and 1 a draw; ties to
    fewer matches played (null last), then the smaller id."""
    latest = latest_stats_per_club(target).where(F.col("won").isNotNull() & F.col("drawn").isNotNull())
    ranked = latest.withColumn("points", (F.lit(3) * F.col("won") + F.col("drawn")).cast("int"))
    order = [F.col("points").desc(), F.col("matches_played").asc_nulls_last(), F.col("id").asc()]
    top = ranked.orderBy(*order).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(
        rank.alias("rank"), "id", "club", "nationality", "matches_played", "won", "drawn", "points"
    )


def possession_population(target: DataFrame) -> DataFrame:
    return with_code(target.where(valid_percent("possession")))


def possession_quantiles_approx(target: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per cleaned nationality: exact row count and approximate median and 90th
    percentile of possession; rank error at most n / accuracy."""
    q = F.percentile_approx("possession", [0.5, 0.9], accuracy)
    return (
        possession_population(target)
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def distinct_clubs_approx(target: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cleaned nationality: rows of registered clubs and an approximate
    count of distinct ids (HyperLogLog++, relative standard deviation rsd)."""
    return (
        with_code(registered(target))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("id", rsd).alias("approx_clubs"))
    )


def possession_passing_correlation(target: DataFrame) -> DataFrame:
    """Per cleaned nationality: Pearson correlation of possession and passing
    accuracy; null with fewer than two rows or a constant column."""
    rows = with_code(target.where(valid_percent("possession") & valid_percent("passing_accuracy")))
    agg = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("possession", "passing_accuracy").alias("c"),
        F.var_pop("possession").alias("vx"),
        F.var_pop("passing_accuracy").alias("vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("code", "n", F.when(ok, F.col("c")).alias("corr"))


def stat_outliers(target: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose possession lies more than k population standard deviations
    from their nationality's mean, with their z-score. The per-code
    statistics have one row per three-letter code at most, a fixed bound,
    so they are broadcast."""
    pop = possession_population(target)
    stats = pop.groupBy("code").agg(F.avg("possession").alias("mu"), F.stddev_pop("possession").alias("sd"))
    joined = pop.join(F.broadcast(stats), pop["code"].eqNullSafe(stats["code"]), "inner").drop(stats["code"])
    z = (F.col("possession") - F.col("mu")) / F.col("sd")
    out = joined.where((F.col("sd") > 0) & (F.abs(F.col("possession") - F.col("mu")) > F.lit(k) * F.col("sd")))
    return out.select(*TARGET_VALUE_COLUMNS, "load_id", "loaded_at", z.alias("z"))


def club_row_skew(target: DataFrame, n: int = 20) -> DataFrame:
    """The ids holding the most rows (ties to the smaller id) and their share
    of all rows, null ids included in the total."""
    total = target.select(F.count(F.lit(1))).scalar()
    counts = target.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("id").asc()]
    top = counts.orderBy(*order).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id",
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
    )


def stat_consistency_violations(target: DataFrame) -> DataFrame:
    """Rows whose statistics contradict themselves, with the first rule broken:
    ``negative`` counts, a ``sum`` of results differing from matches played,
    or a ``possession_range`` / ``passing_range`` value NaN or outside 0 to
    100. Nulls break no rule."""
    negative = F.greatest(*[F.coalesce((F.col(c) < 0), F.lit(False)) for c in COUNT_COLUMNS])
    all_counts = F.greatest(*[F.lit(False)] + [F.col(c).isNull() for c in COUNT_COLUMNS])
    total = F.col("won").cast("bigint") + F.col("drawn").cast("bigint") + F.col("lost").cast("bigint")
    sums = ~all_counts & (total != F.col("matches_played").cast("bigint"))

    def out_of_range(c: str) -> Column:
        x = F.col(c)
        return x.isNotNull() & (F.isnan(x) | (x < 0) | (x > 100))

    rule = (
        F.when(negative, "negative")
        .when(sums, "sum")
        .when(out_of_range("possession"), "possession_range")
        .when(out_of_range("passing_accuracy"), "passing_range")
    )
    return target.withColumn("rule", rule).where(F.col("rule").isNotNull())


def club_stats_history(target: DataFrame) -> DataFrame:
    """Validity intervals per registered club: one snapshot per load (chosen
    by the current-row tie rules), a new version whenever the eight values
    change (null equals null, NaN equals NaN)."""
    snaps = pick_latest(registered(target), ("id", "load_id", "loaded_at"), ())
    values = [c for c in TARGET_VALUE_COLUMNS if c != "id"]
    w = Window.partitionBy("id").orderBy("loaded_at", "load_id")
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("load_id").over(w).isNull()
    marked = snaps.withColumn("opens", first | changed)
    versions = marked.where("opens").select("id", *values, F.col("loaded_at").alias("valid_from"), "load_id")
    wv = Window.partitionBy("id").orderBy("valid_from", "load_id")
    valid_to = F.lead("valid_from").over(wv)
    return versions.select(
        "id", *values, "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")
    )
