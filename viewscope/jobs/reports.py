"""Reports and reshaped views built from the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope.functions import keyword_key, strict_date, strip_space
from viewscope.jobs.core import model, shared_model
from viewscope.operators import overlap, spelling
from viewscope.operators import reshape as r
from viewscope.operators.dedup import desc_all, keep_first
from viewscope.plans.marts import DURATION_COLUMNS
from viewscope.session import prepare, store
from viewscope.sources.raw import RawTables


def contract_device_keys(spark: SparkSession, root: str) -> DataFrame:
    """A surrogate key per distinct raw (contract, MAC) pair."""
    prepare(spark)
    pairs = RawTables(spark, root).contracts().select("contract", "mac").distinct()
    return r.add_surrogate_key(pairs, ["contract", "mac"], name="device_key")


def views_by_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per user, views in April, May and June side by side (0 when none)."""
    facts = model(spark, root).view_facts
    return r.pivot_values(facts, ["user_id"], "report_month", [4, 5, 6],
                          then=F.coalesce(F.col("total_view"), F.lit(0)), otherwise=0,
                          names=["views_m4", "views_m5", "views_m6"]).select(
        "user_id", *[F.col(c).cast("bigint").alias(c) for c in ("views_m4", "views_m5",
                                                                 "views_m6")])


def content_durations_long(spark: SparkSession, root: str) -> DataFrame:
    """The five duration columns of content stats as one row per contract and type."""
    stats = model(spark, root).content_stats.select("contract", *DURATION_COLUMNS)
    return r.unpivot_columns(stats, keep=["contract"])


def union_view_months(spark: SparkSession, root: str) -> DataFrame:
    """One slice per month label, stacked by column name and tagged with the label."""
    prepare(spark)
    views = RawTables(spark, root).monthly_views()
    cols = ["user_id", "contentName", "screenName", "TotalView"]
    months = views.select("month").filter(F.col("month").isNotNull()).distinct()
    rels = {label: views.filter(F.col("month") == label).select(*cols)
            for label in sorted(r[0] for r in months.collect())}
    return r.union_relations(rels)


def app_name_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw content app names ranked by frequency (equal counts share a rank)."""
    prepare(spark)
    logs = RawTables(spark, root).log_content().select(F.col("_source.AppName").alias("app"))
    return r.column_values(logs, "app", value_name="app_name")


def daily_active_users(spark: SparkSession, root: str, start: str = "2022-04-01",
                       end: str = "2022-08-01") -> DataFrame:
    """Distinct searchers, viewers and active users per day, zero-filled.

    (day, user) pairs of both sources are reduced to one row each with two
    flags, then counted per day: two aggregations, no per-day distinct sets.
    """
    m = model(spark, root)
    searches = m.searches("datetime", "user_id").select(F.to_date("datetime").alias("activity_date"), "user_id",
                                     F.lit(1).alias("s"), F.lit(0).alias("v"))
    days = m.content_clean.select("contract", "log_date").distinct()
    views = (days.join(m.contracts_clean.select("contract", "user_id"), "contract")
             .select(F.col("log_date").alias("activity_date"), "user_id",
                     F.lit(0).alias("s"), F.lit(1).alias("v")))
    per_user = (searches.unionByName(views)
                .filter(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull())
                .groupBy("activity_date", "user_id").agg(F.max("s").alias("s"),
                                                          F.max("v").alias("v")))
    per_day = per_user.groupBy("activity_date").agg(
        F.sum("s").cast("bigint").alias("searchers"),
        F.sum("v").cast("bigint").alias("viewers"),
        F.count(F.lit(1)).alias("active_users"))
    spine = r.date_spine(spark, "day", start, end).withColumnRenamed("date_day",
                                                                      "activity_date")
    return (spine.join(per_day, "activity_date", "left")
            .select("activity_date",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("searchers", "viewers", "active_users")]))


def search_blanks_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw search logs with every empty text field turned into null."""
    prepare(spark)
    return r.blank_to_null(RawTables(spark, root).log_search())


def contract_watch_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: total watch time, film minus TV time and film share."""
    stats = model(spark, root).content_stats
    out = r.add_safe_measures(
        stats, sums={"total_duration": DURATION_COLUMNS},
        differences={"film_minus_tv": ("duration_phim_truyen", "duration_truyen_hinh")},
        ratios={"film_share": ("duration_phim_truyen", "total_duration")})
    return out.select("contract", F.col("total_duration").cast("bigint"),
                      F.col("film_minus_tv").cast("bigint"), "film_share")


def duration_histogram(spark: SparkSession, root: str, lo: float = 0, hi: float = 14400,
                       n: int = 24) -> DataFrame:
    """Equal-width histogram of cleaned content durations (hourly buckets up to 4 h)."""
    return r.histogram(model(spark, root).content_clean, "total_duration", lo, hi, n)


def page_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and the source and medium parameters of every page URL."""
    prepare(spark)
    pages = RawTables(spark, root).pages().select("page_id", "url")
    out = r.add_url_parts(pages, "url", params=["source", "medium"])
    return out.select("page_id", "host", "path", F.col("source").alias("utm_source"),
                      F.col("medium").alias("utm_medium"))


def search_calendar_columns(spark: SparkSession, root: str, since: str = "2022-06-01"
                            ) -> DataFrame:
    """Week start (Sunday), month end, one-week shift and weeks since a start date."""
    events = model(spark, root).searches("event_id", "datetime")
    weeks = r.add_calendar_columns(events, "datetime", "week", since=since, shift=1,
                                   names={"start": "week_start", "shifted": "shifted",
                                          "since": "weeks_since"})
    return weeks.select("event_id", "datetime", "week_start",
                        F.last_day("datetime").alias("month_end"), "shifted", "weeks_since")


def typed_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations with the index as a number and the date text safely typed."""
    prepare(spark)
    regs = RawTables(spark, root).user_registrations()
    typed = r.cast_columns(regs, {"_c0": "bigint", "created_date": "date:yyyy-MM-dd"})
    return typed.select(F.col("_c0").alias("row_index"), F.col("log_user_id").alias("user_id"),
                        "created_date")


TV_PLATFORMS = ["smarttv", "settopbox"]


def user_keyword_lists(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Per user: five most searched keywords, whether they used a TV, one platform."""
    search = model(spark, root).searches("user_id", "keyword", "platform").filter(F.col("keyword").isNotNull())
    counts = search.groupBy("user_id", "keyword").agg(F.count(F.lit(1)).alias("n"))
    lists = r.rollup_lists(counts, ["user_id"], "keyword", sep=",",
                           order_by=[F.desc("n"), F.asc("keyword")], limit=top,
                           name="top_keywords")
    flags = search.groupBy("user_id").agg(
        F.bool_or(F.lower("platform").isin(TV_PLATFORMS)).alias("used_tv"),
        F.max("platform").alias("any_platform"))
    return (lists.join(flags, "user_id")
            .select("user_id", "top_keywords", F.coalesce("used_tv", F.lit(False))
                    .alias("used_tv"), "any_platform"))


NORM_MAC_BODY = (r"nullif(nullif(upper(regexp_replace(regexp_replace(x, '[:\\-]', ''), "
                 r"'(?U)^\\s+|\\s+$', '')), ''), 'NULL')")


def normalized_macs(spark: SparkSession, root: str) -> DataFrame:
    """Every raw contract row with its MAC normalised by a declared SQL function."""
    prepare(spark)
    contracts = RawTables(spark, root).contracts().select("contract", "mac")
    return r.apply_sql_function(contracts, "norm_mac", [("x", "STRING")], "STRING",
                                NORM_MAC_BODY, inputs=["mac"], output="mac_norm")


def contract_mac_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per (contract, MAC) in cleaned content logs: first and last day, log count."""
    logs = model(spark, root).content_clean.filter(F.col("mac_address").isNotNull())
    return logs.groupBy("contract", "mac_address").agg(
        F.min("log_date").alias("first_seen"), F.max("log_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_logs"))


def keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month: search events, those whose keyword has a category, and the share.

    Searches are counted per keyword before the join, so a popular keyword is one row in it.
    """
    m = model(spark, root)
    keys = (m.keyword_mapping_std.filter(F.col("keyword").isNotNull())
            .select(keyword_key("keyword").alias("_key")).distinct())
    counts = (m.searches("datetime", "keyword").filter(F.col("keyword").isNotNull())
              .groupBy(F.trunc(F.to_date("datetime"), "month").alias("month_start"),
                       keyword_key("keyword").alias("_key"))
              .agg(F.count(F.lit(1)).alias("_events")))
    flagged = counts.join(keys.withColumn("_mapped", F.lit(True)), "_key", "left")
    return (flagged.groupBy("month_start")
            .agg(F.sum("_events").alias("events"),
                 F.sum(F.when(F.col("_mapped"), F.col("_events")).otherwise(0)).alias("mapped_events"))
            .withColumn("mapped_share", F.col("mapped_events") / F.col("events")))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users and mean active days per lifecycle segment and subscriber flag."""
    mart = shared_model(spark, root).customer_360
    return mart.groupBy("customer_lifecycle_segment", "is_subscriber").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("total_active_days_count").alias("avg_active_days"))


def taste_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per (June category, July category, status)."""
    taste = model(spark, root).search_taste
    return taste.groupBy("category_m6", "category_m7", "taste_status").agg(
        F.count(F.lit(1)).alias("users"))


def registration_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active users per registration-month cohort and activity month."""
    m = shared_model(spark, root)
    cohorts = (m.spine.filter(F.col("user_id").isNotNull())
               .select("user_id", F.trunc(strict_date("created_date"), "month")
                       .alias("cohort_month"))
               .filter(F.col("cohort_month").isNotNull()))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (m.activity.filter(F.col("activity_date").isNotNull())
              .select("user_id", F.trunc("activity_date", "month").alias("activity_month"))
              .distinct())
    active = (months.join(cohorts, "user_id")
              .groupBy("cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "active_users", "cohort_size")


def latest_contract_update(spark: SparkSession, root: str) -> DataFrame:
    """The latest change per contract value from the change feed."""
    prepare(spark)
    updates = RawTables(spark, root).contract_updates()
    return keep_first(updates, ["contract"],
                      desc_all("updated_at", "load_date", "update_id"))


def content_daily_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Per log day and content type: logs, contracts watching, and total watch time.

    Applications outside the five content types count as ``Other``.
    """
    from viewscope.plans.marts import content_type
    logs = model(spark, root).content_clean.select(
        "log_date", "contract", "total_duration",
        F.coalesce(content_type("app_name"), F.lit("Other")).alias("content_type"))
    return logs.groupBy("log_date", "content_type").agg(
        F.count(F.lit(1)).alias("n_logs"),
        F.count_distinct("contract").alias("n_contracts"),
        F.sum("total_duration").cast("bigint").alias("total_watch_time"))


def contract_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a contract's status in the change feed, with the status before.

    Versions are ordered by update time then feed sequence; statuses
    compare after stripping and lower-casing, so ``Active`` equals
    ``active``.  The previous version is found per contract in range
    buckets of time, so a contract with a very long feed is still spread
    over many tasks.
    """
    from viewscope.operators.windows import with_neighbour
    prepare(spark)
    feed = (RawTables(spark, root).contract_updates()
            .filter(F.col("contract").isNotNull() & F.col("updated_at").isNotNull())
            .select("contract", "updated_at", "update_id",
                    F.lower(strip_space("status")).alias("status")))
    # The previous update id is never null, so it also marks the first version.
    prev = with_neighbour(feed, ["contract"], ["updated_at", "update_id"],
                          ["status", "update_id"], "previous")
    return (prev.filter(F.col("previous_update_id").isNotNull()
                        & ~F.col("status").eqNullSafe(F.col("previous_status")))
            .select("contract", F.col("updated_at").alias("changed_at"), "update_id",
                    "previous_status", "status"))


def search_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Search sessions per user, split after ``gap_minutes`` without a search.

    One row per session: start, end, events, distinct keywords and length in
    seconds.  Both the previous-event lookup and the carried session start
    run in range buckets of time, so a user with a huge share of all
    searches is spread over many tasks.
    """
    from viewscope.operators.windows import running_max, with_neighbour
    # The bucket boundaries are sampled from the input, so the deduplicated
    # events are stored once rather than recomputed for each sample.
    events = shared_model(spark, root, ["search_clean"]).search_clean.select(
        "user_id", "datetime", "event_id", "keyword")
    prev = with_neighbour(events, ["user_id"], ["datetime", "event_id"], ["datetime"],
                          "previous")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    starts = prev.withColumn(
        "_start", F.when(F.col("previous_datetime").isNull()
                         | (F.col("datetime") > F.col("previous_datetime") + gap),
                         F.col("datetime")))
    carried = running_max(starts, ["user_id"], ["datetime", "event_id"], "_start",
                          "session_start")
    return (carried.groupBy("user_id", "session_start")
            .agg(F.max("datetime").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("keyword").alias("n_keywords"))
            .withColumn("duration_seconds",
                        (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6))


def daily_plan_mix(spark: SparkSession, root: str) -> DataFrame:
    """Active contracts per plan on every load day.

    A contract's state on a day is its latest update among all loaded so far.
    Only changes of state are counted, one out of the old plan and one into
    the new, and added up over the load days, so no contract is repeated for
    the days on which nothing happened to it.
    """
    prepare(spark)
    updates = RawTables(spark, root).contract_updates().filter(
        "contract IS NOT NULL AND load_date IS NOT NULL")
    active = F.coalesce(F.lower(strip_space("status")) == "active", F.lit(False))
    state = F.struct("updated_at", "load_date", "update_id", "plan", active.alias("active"))
    daily = updates.groupBy("contract", "load_date").agg(F.max(state).alias("s"))
    so_far = Window.partitionBy("contract").orderBy("load_date")
    daily = daily.withColumn("s", F.max("s").over(so_far)).withColumn("old", F.lag("s").over(so_far))
    moves = F.array(F.struct(F.col("s.plan").alias("plan"), F.col("s.active").alias("counts"),
                             F.lit(1).alias("change")),
                    F.struct(F.col("old.plan").alias("plan"), F.col("old.active").alias("counts"),
                             F.lit(-1).alias("change")))
    changes = (daily.select("load_date", F.explode(moves).alias("m")).filter("m.counts")
               .groupBy("load_date", F.col("m.plan").alias("plan"))
               .agg(F.sum("m.change").alias("change")))
    days = [r[0] for r in updates.select("load_date").distinct().collect()]
    every_day = changes.select("plan").distinct().select(
        F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")).alias("load_date"),
        "plan", F.lit(0).cast("long").alias("change"))
    total = F.sum("change").over(Window.partitionBy("plan").orderBy("load_date"))
    return (changes.unionByName(every_day).groupBy("load_date", "plan").agg(F.sum("change").alias("change"))
            .select("load_date", "plan", total.alias("active_contracts")).filter("active_contracts > 0"))


def registrations_by_quarter(spark: SparkSession, root: str, start: str = "2019-01-01",
                             end: str = "2022-07-01") -> DataFrame:
    """Newly registered users per quarter and their running total.

    Quarters without registrations are listed too; registration texts that
    are no valid date count nowhere.
    """
    users = model(spark, root).registrations_clean.filter(F.col("user_id").isNotNull())
    new = (users.groupBy(F.trunc(strict_date("created_date"), "quarter").alias("quarter_start"))
           .agg(F.count(F.lit(1)).alias("n")))
    quarters = r.date_spine(spark, "quarter", start, end).withColumnRenamed(
        "date_quarter", "quarter_start")
    return (quarters.join(new, "quarter_start", "left")
            .select("quarter_start", F.coalesce("n", F.lit(0)).alias("new_users"))
            .withColumn("total_users", F.sum("new_users").over(Window.orderBy("quarter_start"))))


def monthly_title_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Titles ranked by their number of viewers in each month, with the rank of the month before.

    Ranks come from the number of titles at each audience size, a short list,
    so a month's titles are never sorted in one task.
    """
    titles = (model(spark, root).view_facts.groupBy("report_month", "content_name")
              .agg(F.count_distinct("user_id").alias("viewers"),
                   F.sum(F.coalesce("total_view", F.lit(0))).alias("total_views")))
    above = (Window.partitionBy("report_month").orderBy(F.desc("viewers"))
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = titles.groupBy("report_month", "viewers").agg(F.count(F.lit(1)).alias("n")).select(
        "report_month", "viewers",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    months = Window.partitionBy("content_name").orderBy("report_month")
    followed = F.lag("report_month").over(months) == F.col("report_month") - 1
    return titles.join(ranks, ["report_month", "viewers"]).select(
        "report_month", "content_name", "viewers", "total_views", "rank",
        F.when(followed, F.lag("rank").over(months)).alias("previous_rank"))


def monthly_subscriber_churn(spark: SparkSession, root: str) -> DataFrame:
    """Contracts gained and lost per month, and the churn rate.

    A contract's state at the end of a month is its latest update so far.
    Only changes of state are counted and added up over the months.
    """
    prepare(spark)
    updates = RawTables(spark, root).contract_updates().filter(
        "contract IS NOT NULL AND updated_at IS NOT NULL")
    active = F.coalesce(F.lower(strip_space("status")) == "active", F.lit(False)).alias("active")
    month = F.trunc("updated_at", "month").alias("month_start")
    ends = updates.groupBy("contract", month).agg(
        F.max(F.struct("updated_at", "load_date", "update_id", active))["active"].alias("active"))
    before = F.lag("active", 1, False).over(Window.partitionBy("contract").orderBy("month_start"))
    moves = ends.withColumn("before", before).groupBy("month_start").agg(
        F.count_if(F.expr("active AND NOT before")).alias("gained"),
        F.count_if(F.expr("before AND NOT active")).alias("lost"))
    every_month = (moves.agg(F.min("month_start").alias("a"), F.max("month_start").alias("b"))
                   .filter("a IS NOT NULL")
                   .select(F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month_start")))
    at_end = F.sum(F.col("gained") - F.col("lost")).over(Window.orderBy("month_start"))
    return (every_month.join(moves, "month_start", "left").na.fill(0, ["gained", "lost"])
            .withColumn("active_end", at_end)
            .withColumn("active_start", F.expr("active_end - gained + lost"))
            .select("month_start", "active_start", "gained", "lost", "active_end",
                    F.expr("lost / nullif(active_start, 0)").alias("churn_rate")))


def search_conversion(spark: SparkSession, root: str, month: str = "2022-06-01") -> DataFrame:
    """Which keywords of a month name a title, and how many searchers then watched it.

    A keyword names a title that equals it or that goes on after it with
    `` - ``, as episodes do.  Every title therefore lists the few keywords
    that could name it, and all comparisons are joins on equal values.
    """
    m = model(spark, root)
    first = F.lit(month).cast("date")
    searched = (m.searches("datetime", "user_id", "keyword")
                .filter(F.trunc("datetime", "month") == first)
                .select(keyword_key("keyword").alias("keyword_key"), "user_id")
                .filter(F.col("keyword_key") != "").distinct())
    views = m.view_facts.select("user_id", "report_month", keyword_key("content_name").alias("title"))
    names = F.explode(F.expr(
        "array_append(transform(filter(sequence(1, length(title)), i -> substr(title, i, 3) = ' - '),"
        " i -> left(title, i - 1)), title)")).alias("keyword_key")
    catalogue = (views.select("title").distinct().select(names).distinct()
                 .withColumn("_named", F.lit(True)))
    watched = (views.filter(F.col("report_month") == F.month(first)).select("user_id", "title")
               .distinct().select("user_id", names).distinct().withColumn("_watched", F.lit(True)))
    keywords = searched.join(watched, ["keyword_key", "user_id"], "left").groupBy("keyword_key").agg(
        F.count(F.lit(1)).alias("searchers"), F.count("_watched").alias("watchers"))
    return keywords.join(catalogue, "keyword_key", "left").select(
        "keyword_key", "searchers", F.coalesce("_named", F.lit(False)).alias("in_catalogue"), "watchers")


def distance_between_points(spark: SparkSession, root: str) -> DataFrame:
    """How far from its contract's registered address each set-top box reported, in km.

    Reports without a position, and those with a latitude beyond the poles, have no distance.
    """
    prepare(spark)
    points = RawTables(spark, root).read("coordinates")
    sound = F.lit(True)
    for side in ("1", "2"):
        lat, lon = F.col(f"lat_{side}"), F.col(f"lon_{side}")
        sound = sound & (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~((lat == 0) & (lon == 0))
    kept = [F.when(sound, F.col(c)).alias(c) for c in ("lat_1", "lon_1", "lat_2", "lon_2")]
    return r.add_distance(points.select("report_id", "contract", *kept), "lat_1", "lon_1", "lat_2", "lon_2",
                          unit="km", name="distance_km")


def keyword_corrections(spark: SparkSession, root: str) -> DataFrame:
    """For each searched keyword the more popular spelling that was probably meant.

    Spellings are alike if they differ in diacritics only, or by one character
    from five characters on.
    """
    searches = model(spark, root, search_columns=("event_id", "user_id", "datetime", "keyword")).search_clean
    counts = (searches.filter(F.col("keyword").isNotNull()).groupBy(keyword_key("keyword").alias("keyword_key"))
              .agg(F.count(F.lit(1)).alias("searches")).filter("keyword_key != ''"))
    return spelling.better_spellings(store(counts, "keyword-counts"), "keyword_key", "searches")


def titles_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    """For every title the ten titles whose audience overlaps most with its own."""
    found = overlap.most_overlapping(model(spark, root).view_facts, "content_name", "user_id")
    return found.select(F.col("item").alias("content_name"), "rank", F.col("other").alias("similar_title"),
                        F.col("shared").alias("shared_viewers"), "similarity")
