"""Traffic statistics over parsed views and raw lines: daily and per-wiki counts, rankings,
cohorts, rollups, parameter inventories, file and lateness checks.

Every statistic is an aggregate that Spark computes partially before the
shuffle; distinct counts are planned by Spark as two aggregation levels, so
a hot key (a crawler user, a popular wiki) is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiroute.functions import logs
from wikiroute.operators import events as ev
from wikiroute.operators.ranking import top_k_per_group


def daily_active_users(timed_complete: DataFrame) -> DataFrame:
    """Per UTC day: views (repeats counted) and distinct users."""
    return timed_complete.groupBy(logs.utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("user_id").alias("users"),
    )


def wiki_daily_views(timed_complete: DataFrame) -> DataFrame:
    """Per (wiki, UTC day): views, distinct users and distinct articles."""
    return timed_complete.groupBy("wiki_id", logs.utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("article_id").alias("articles"),
    )


def top_articles_per_wiki(complete: DataFrame, k: int = 10) -> DataFrame:
    """Each wiki's ``k`` most viewed articles, ties by article id, with views, users and rank."""
    per_article = complete.groupBy("wiki_id", "article_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("user_id").alias("users"),
    )
    ranked = top_k_per_group(
        per_article, ["wiki_id"], [F.col("views").desc(), F.col("article_id").asc()], k,
    )
    return ranked.select("wiki_id", "article_id", "views", "users", F.col("rank").cast("int"))


def top_readers_per_wiki(complete: DataFrame, k: int = 5) -> DataFrame:
    """Each wiki's ``k`` users with the most views there, ties by user id, with views and rank."""
    per_user = complete.groupBy("wiki_id", "user_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_k_per_group(
        per_user, ["wiki_id"], [F.col("views").desc(), F.col("user_id").asc()], k,
    )
    return ranked.select("wiki_id", "user_id", "views", F.col("rank").cast("int"))


def top_users_by_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` user ids with the most lines, with their share of all lines.

    Lines without a user id are not ranked but count in the total.  The
    ranking is a map-side top-k (``orderBy`` + ``limit``), and the total is a
    scalar subquery, so no step gathers all users in one task.
    """
    users = ev.log_user_extract(lines).select("user_id")
    total = lines.select(F.count(F.lit(1)).alias("n"))
    per_user = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    top = per_user.orderBy(F.col("lines").desc(), F.col("user_id").asc()).limit(k)
    # Numbering the at most k rows left after the limit in one partition.
    w = Window.orderBy(F.col("lines").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "lines",
        (F.col("lines") / total.scalar()).alias("share"),
    )


def article_revisit_users(complete: DataFrame) -> DataFrame:
    """Per article: readers, readers with two or more views of it, and their share."""
    per_reader = complete.groupBy("wiki_id", "article_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_reader.groupBy("wiki_id", "article_id").agg(
        F.count(F.lit(1)).alias("readers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("revisitors"),
    ).withColumn("revisit_share", F.col("revisitors") / F.col("readers"))


def cross_wiki_article_ids(complete: DataFrame) -> DataFrame:
    """Article ids seen on two or more wikis, with the number of wikis and views."""
    return (
        complete.groupBy("article_id")
        .agg(F.countDistinct("wiki_id").alias("wikis"), F.count(F.lit(1)).alias("views"))
        .where(F.col("wikis") >= 2)
    )


def param_key_inventory(lines: DataFrame) -> DataFrame:
    """Per request parameter key: lines carrying it, occurrences and distinct values.

    Each line's pieces after the path are exploded once; a piece is marked
    when it is the first of its key in the line, so ``lines`` counts each
    line once per key without grouping by line.
    """
    params = logs.request_parameters(logs.tokenize("raw"))
    pieces = lines.select(params.alias("p")).where(F.col("p").isNotNull()).select(
        F.slice("p", 2, F.greatest(F.size("p") - 1, F.lit(0))).alias("pieces")
    )
    keyed = pieces.select(
        F.transform("pieces", lambda x: logs.param_key(x)).alias("keys"),
        "pieces",
    )
    marked = keyed.select(
        F.explode(
            F.transform(
                "pieces",
                lambda x, i: F.struct(
                    logs.param_key(x).alias("k"),
                    logs.piece_value(x).alias("v"),
                    (F.array_position(F.col("keys"), logs.param_key(x)) == i + 1).alias("first"),
                ),
            )
        ).alias("e")
    )
    return marked.groupBy(F.col("e.k").alias("param_key")).agg(
        F.count(F.when(F.col("e.first"), 1)).alias("lines"),
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("e.v").alias("distinct_values"),
    )


def site_catalog_mismatch(lines: DataFrame, wikis: DataFrame) -> DataFrame:
    """Lines whose wiki id is unknown, or whose site or language differs from the catalog, per wiki and problem."""
    tokens = logs.tokenize("raw")
    parsed = lines.select(
        logs.field(tokens, logs.SITE_FIELD).alias("site"),
        logs.field(tokens, logs.LANG_FIELD).alias("lang"),
        logs.request_param(logs.WIKI_KEY, logs.field(tokens, logs.REQUEST_FIELD)).alias("wiki_id"),
    ).where(F.col("wiki_id").isNotNull())
    catalog = wikis.select("wiki_id", F.col("site").alias("cat_site"), F.col("lang").alias("cat_lang"), F.lit(True).alias("known"))
    joined = parsed.join(catalog, on="wiki_id", how="left")
    problem = (
        F.when(F.col("known").isNull(), F.lit("unknown_wiki"))
        .when(~F.col("site").eqNullSafe(F.col("cat_site")), F.lit("site"))
        .when(F.col("cat_lang").isNotNull() & ~F.col("lang").eqNullSafe(F.col("cat_lang")), F.lit("lang"))
    )
    return (
        joined.select("wiki_id", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("wiki_id", "problem")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def file_ingest_stats(lines: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct line numbers, quarantined rows and the range of event times."""
    checked = ev.parse_checked(lines, keep=("log_file", "line_no")).withColumnRenamed("timestamp", "ts")
    return checked.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.count("reason").alias("bad_rows"),
        F.min("ts").alias("min_event_time"),
        F.max("ts").alias("max_event_time"),
    )


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per lag of one hour or more between a line's event hour and its file's hour: lines and files."""
    timed_lines = lines.select(
        "log_file",
        logs.event_time(logs.tokenize("raw")).alias("ts"),
        logs.arrival_hour("log_file").alias("file_hour"),
    ).where(F.col("ts").isNotNull())
    lag = (F.floor(F.unix_seconds("file_hour") / 3600) - F.floor(F.unix_seconds("ts") / 3600)).cast("int")
    return (
        timed_lines.select("log_file", lag.alias("lag_hours"))
        .where(F.col("lag_hours") >= 1)
        .groupBy("lag_hours")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("log_file").alias("files"))
    )


def rolling_active_users(timed_complete: DataFrame, days: int = 7) -> DataFrame:
    """For every date from the first to the last with views: distinct users and views over the trailing ``days`` days.

    Each (user, day) and each day's view count is sent to the ``days`` dates
    whose window covers it, so the distinct count is one grouped aggregate
    with no window over all dates.
    """
    # Every branch starts from the per-(user, day) counts, so the log is
    # parsed and shuffled once and the branches reuse that exchange.
    user_days = (
        timed_complete.select("user_id", logs.utc_date("timestamp").alias("day"))
        .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    daily_views = user_days.groupBy("day").agg(F.sum("n").alias("views"))
    calendar = daily_views.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"), "hi"
    )
    spread = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_o")
    # Counting users only where n > 0 (always) keeps column n in this branch
    # too, so both branches read the same aggregate and share its shuffle.
    user_reach = (
        user_days.select("user_id", "day", "n", spread)
        .select("user_id", "n", F.date_add("day", F.col("_o")).alias("day"))
        .groupBy("day").agg(F.countDistinct(F.when(F.col("n") > 0, F.col("user_id"))).alias("users"))
    )
    view_reach = (
        daily_views.select("day", "views", spread)
        .select(F.date_add("day", F.col("_o")).alias("day"), "views")
        .groupBy("day").agg(F.sum("views").alias("views"))
    )
    return (
        calendar.join(user_reach, "day", "left")
        .join(view_reach, "day", "left")
        .select(
            "day",
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
            F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        )
    )


def cohort_retention(timed_complete: DataFrame) -> DataFrame:
    """Per cohort day (a user's first day) and day offset: users of the cohort seen that day."""
    user_days = timed_complete.select("user_id", logs.utc_date("timestamp").alias("day")).distinct()
    cohorts = user_days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    return (
        user_days.join(cohorts, "user_id")
        .groupBy("cohort_day", F.datediff("day", "cohort_day").cast("int").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def wiki_lang_rollup(complete: DataFrame, wikis: DataFrame) -> DataFrame:
    """Views and users per (catalog language, wiki), per language and overall (a rollup)."""
    catalog = wikis.select("wiki_id", F.col("lang").alias("cat_lang"))
    joined = complete.select("user_id", "wiki_id").join(catalog, on="wiki_id", how="left")
    labelled = joined.select("user_id", "wiki_id", F.coalesce("cat_lang", F.lit("unknown")).alias("lang"))
    rolled = labelled.rollup("lang", "wiki_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("user_id").alias("users"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "wiki").when(F.col("_g") == 1, "lang").otherwise("all")
    return rolled.select(level.alias("level"), "lang", "wiki_id", "views", "users")


def visit_count_histogram(complete: DataFrame) -> DataFrame:
    """Number of users with exactly k complete views, for each k that occurs."""
    per_user = complete.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    return per_user.groupBy("visits").agg(F.count(F.lit(1)).alias("users"))


def single_view_users_by_wiki(complete: DataFrame) -> DataFrame:
    """Users with exactly one complete view, counted by the wiki of that view."""
    per_user = complete.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("wiki_id").alias("wiki_id"))
    return per_user.where(F.col("n") == 1).groupBy("wiki_id").agg(F.count(F.lit(1)).alias("users"))


def user_visit_summary(events: DataFrame) -> DataFrame:
    """Per user id: lines, complete and untimed views, distinct articles and wikis, first and last time seen."""
    complete = ev.is_complete()
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(complete, 1)).alias("complete_views"),
            F.count(F.when(complete & F.col("timestamp").isNull(), 1)).alias("untimed_views"),
            F.countDistinct(F.when(complete, F.struct("wiki_id", "article_id"))).alias("articles"),
            F.countDistinct(F.when(complete, F.col("wiki_id"))).alias("wikis"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def user_dwell_times(complete: DataFrame, min_visits: int = 2) -> DataFrame:
    """For users with at least ``min_visits`` complete views: timed views and seconds from earliest to latest."""
    per_user = complete.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("timestamp").alias("timed_views"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
    )
    return per_user.where(F.col("visits") >= min_visits).select(
        "user_id", "timed_views",
        (F.unix_seconds("hi") - F.unix_seconds("lo")).cast("bigint").alias("span_seconds"),
    )


def heavy_hitter_articles(complete: DataFrame, share: float = 0.001) -> DataFrame:
    """(wiki, article) pairs with more than ``share`` of all complete views, with their counts.

    Counts are exact (a partial-then-final aggregate), which meets any
    error bound; the threshold is a scalar subquery over the same views.
    """
    total = complete.select(F.count(F.lit(1)).alias("n"))
    per_pair = complete.groupBy("wiki_id", "article_id").agg(F.count(F.lit(1)).alias("views"))
    return per_pair.where(F.col("views") > F.lit(share) * total.scalar()).select(
        "wiki_id", "article_id", F.col("views").cast("double").alias("est_views")
    )


def approx_distinct_users_per_wiki(complete: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per wiki (relative standard deviation ``rsd``)."""
    return complete.groupBy("wiki_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def approx_daily_active_users(timed_complete: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct users, and exact views."""
    return timed_complete.groupBy(logs.utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("views"),
    )


def approx_user_view_quantiles(complete: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of complete views per user; each answer is a count some user has.

    ``percentile_approx`` keeps a mergeable quantile summary with rank
    error at most ``1 / accuracy``.
    """
    per_user = complete.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = per_user.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    return summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("views"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.views").cast("bigint").alias("views")
    )


def user_sample(lines: DataFrame, rate: float = 0.01, seed: int = 0x5EED) -> DataFrame:
    """All lines of a repeatable ``rate`` sample of user ids.

    A user is chosen when a 64-bit hash of its id falls below ``rate`` of
    the hash range, so the choice depends on the id alone: the same on every
    run, on other data and under any partitioning.  Lines without a user id
    are never chosen.
    """
    users = logs.user_id(logs.tokenize("raw"))
    scale = 1 << 20
    bucket = F.pmod(F.xxhash64(F.lit(seed), users), F.lit(scale))
    return lines.where(users.isNotNull() & (bucket < int(rate * scale))).select("raw", "log_file", "line_no")
