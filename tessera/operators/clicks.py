"""Ad-click operators: parse, blacklist, sliding windows, daily totals, top-k.

The flow of the click reports is

    log -> parse_messages -> clicks (one per message) -> drop stored bans
        -> detect_offenders -> apply_bans (feedback) -> accepted clicks
        -> daily totals -> top ads / heavy users / sliding ad counts

Every step is a DataFrame expression; the only shuffles are the message
de-duplication (keyed by offset), the pane and window aggregations, and
the joins to per-user lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.clicklog import (
    field,
    has_click_shape,
    line_fields,
    reject_reason,
    utc_day_text,
)
from tessera.operators.joins import attach_lookup, drop_listed
from tessera.operators.windows import (
    each_window,
    pane_counts,
    pane_number,
    pane_time,
    sliding_counts,
    window_groups,
    window_stamp,
    windows_above,
)
from tessera.sources.clicklog import MESSAGE_KEY

CLICK_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "ts_ms",
    "province",
    "city",
    "user_id",
    "ad_id",
]

# Blacklist rule: more than 100 clicks in 5 minutes, checked every 30 seconds.
BAN_THRESHOLD = 100
BAN_WINDOW_SECONDS = 300
BAN_SLIDE_SECONDS = 30

# Heavy-user rule: more than 30 clicks in 10 minutes, checked every minute.
HEAVY_THRESHOLD = 30
HEAVY_WINDOW_SECONDS = 600
HEAVY_SLIDE_SECONDS = 60

TOP_K = 5


def parse_messages(log: DataFrame) -> DataFrame:
    """Add the parsed click fields and a ``reason`` (NULL for a valid click).

    A line is a click when it has the click shape (one regular expression)
    and its three numbers fit in 64 bits. Works on batch and streaming
    DataFrames alike; keeps every input column.
    """
    line = F.col("line")
    parts = line_fields(line)
    shaped = F.coalesce(has_click_shape(line), F.lit(False))
    ts = F.when(shaped, field(parts, 0).try_cast("bigint"))
    user = F.when(shaped, field(parts, 3).try_cast("bigint"))
    ad = F.when(shaped, field(parts, 4).try_cast("bigint"))
    valid = shaped & ts.isNotNull() & user.isNotNull() & ad.isNotNull()
    return log.select(
        *log.columns,
        ts.alias("ts_ms"),
        field(parts, 1).alias("province"),
        field(parts, 2).alias("city"),
        user.alias("user_id"),
        ad.alias("ad_id"),
        reject_reason(line, parts, valid).alias("reason"),
    )


def parse_click_log(log: DataFrame, with_arrival: bool = False, columns: Sequence[str] = CLICK_COLUMNS) -> DataFrame:
    """Typed clicks, one per message; unparseable messages are left out.

    The same rule as ``parse_messages``, in its cheapest form: one regular
    expression keeps the lines of click shape (fields 1, 4 and 5 ASCII
    integers), and a cast then leaves out numbers outside 64-bit range. With
    ``with_arrival`` the message's ``arrival_ts`` is kept as well. A report that
    needs only some ``columns`` (the message key among them) spares the others
    the way through the shuffle and the memory of its tasks.
    """
    extra = ["arrival_ts"] if with_arrival else []
    fields = line_fields(F.col("line"))
    shaped = log.select(*MESSAGE_KEY, *extra, "line").where(has_click_shape(F.col("line")))
    typed = shaped.select(
        *MESSAGE_KEY,
        *extra,
        field(fields, 0).try_cast("bigint").alias("ts_ms"),
        field(fields, 1).alias("province"),
        field(fields, 2).alias("city"),
        field(fields, 3).try_cast("bigint").alias("user_id"),
        field(fields, 4).try_cast("bigint").alias("ad_id"),
    )
    # Every click has a user; saying so gives every plan over the clicks the
    # same predicate, whichever joins follow, so a report that reads the clicks
    # twice (ban detection and the report itself) shares one scan.
    valid = F.col("ts_ms").isNotNull() & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull()
    clicks = typed.where(valid).select(*columns, *extra)
    # Copies of a message are identical rows, so distinct rows are distinct
    # messages. The hash aggregate collapses copies inside each map task before
    # the shuffle, so even a message copied a great many times sends at most
    # one row per task to the reducer.
    return clicks.distinct()


def click_log_rejects(log: DataFrame) -> DataFrame:
    """The messages that are not clicks, with the stored line and the reason."""
    parsed = parse_messages(log.select(*MESSAGE_KEY, "line"))
    rejects = parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "line", "reason")
    return rejects.distinct()


def blacklist_filter(
    clicks: DataFrame, stored_bans: DataFrame
) -> DataFrame:
    """Clicks of users not present in the stored ban table (presence only)."""
    return drop_listed(clicks, stored_bans, "user_id")


def user_window_counts(
    clicks: DataFrame,
    ms: Column | None = None,
    length_seconds: int = BAN_WINDOW_SECONDS,
    slide_seconds: int = BAN_SLIDE_SECONDS,
) -> DataFrame:
    """Clicks per user and sliding window: user_id, window_start, window_end, clicks."""
    return sliding_counts(clicks, ["user_id"], F.col("ts_ms") if ms is None else ms, length_seconds, slide_seconds)


def slides_per_window(length_seconds: int, slide_seconds: int) -> int:
    """A window's length in slides, which both user rules need to be whole."""
    if length_seconds % slide_seconds:
        raise ValueError("a window must be a whole number of slides")
    return length_seconds // slide_seconds


def first_windows_above(panes: DataFrame, threshold: int, length: int) -> DataFrame:
    """Per user the earliest window of ``length`` panes with more than ``threshold`` clicks.

    Returns user_id, last_pane (of that window) and clicks. The count of a
    window grows only where a pane enters it at its end, so the earliest window
    over the limit ends with one of the user's own panes.
    """
    window = Window.partitionBy("user_id").orderBy("pane").rangeBetween(1 - length, Window.currentRow)
    first = (
        panes.withColumn("clicks", F.sum("n").over(window))
        .where(F.col("clicks") > F.lit(threshold))
        .groupBy("user_id")
        .agg(F.min(F.struct("pane", "clicks")).alias("first"))
    )
    return first.select("user_id", F.col("first.pane").alias("last_pane"), F.col("first.clicks").alias("clicks"))


def ban_panes(
    clicks: DataFrame,
    ms: Column | None = None,
    threshold: int = BAN_THRESHOLD,
    length_seconds: int = BAN_WINDOW_SECONDS,
    slide_seconds: int = BAN_SLIDE_SECONDS,
) -> DataFrame:
    """One row per user with a window over ``threshold`` clicks: user_id, last_pane, clicks.

    A ban begins with the end of the user's earliest such window, that is after
    ``last_pane``. A user's clicks before it are never filtered, so the raw
    clicks decide the ban without any recursion.
    """
    length = slides_per_window(length_seconds, slide_seconds)
    panes = pane_counts(clicks, ["user_id"], F.col("ts_ms") if ms is None else ms, slide_seconds)
    return first_windows_above(panes, threshold, length)


def ban_time(slide_seconds: int = BAN_SLIDE_SECONDS) -> Column:
    """When a ban begins, as a timestamp."""
    return pane_time(F.col("last_pane") + 1, slide_seconds).alias("banned_at")


def detect_offenders(clicks: DataFrame, ms: Column | None = None) -> DataFrame:
    """The users to ban: user_id, banned_at and the clicks of the window that bans them."""
    return ban_panes(clicks, ms).select("user_id", ban_time(), "clicks")


def is_banned(slide_seconds: int = BAN_SLIDE_SECONDS) -> Column:
    """Whether a click comes at or after its user's ban; false for users without one."""
    late = pane_number(F.col("ts_ms"), slide_seconds) > F.col("last_pane")
    return F.coalesce(late, F.lit(False))


def apply_bans(clicks: DataFrame, bans: DataFrame, slide_seconds: int = BAN_SLIDE_SECONDS) -> DataFrame:
    """Clicks that happened strictly before their user's ban (all, if never banned).

    ``bans`` has user_id and last_pane, as from ``ban_panes``.
    """
    joined = attach_lookup(clicks, bans.select("user_id", "last_pane"), "user_id")
    return joined.where(~is_banned(slide_seconds)).select(*clicks.columns)


def daily_city_ad_clicks(accepted: DataFrame, clicks: Column | None = None) -> DataFrame:
    """Clicks per UTC event date, province, city and ad; ``clicks`` counts them another way than one per row."""
    return accepted.groupBy(
        utc_day_text(F.col("ts_ms")).alias("date"), "province", "city", "ad_id"
    ).agg((F.count(F.lit(1)) if clicks is None else clicks).alias("clicks"))


def daily_province_ad_clicks(city_totals: DataFrame) -> DataFrame:
    """City totals summed up to date, province and ad."""
    return city_totals.groupBy("date", "province", "ad_id").agg(
        F.sum("clicks").cast("bigint").alias("clicks")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], score: str, tie_break: str, k: int = TOP_K
) -> DataFrame:
    """First ``k`` rows per group by ``score`` descending, ``tie_break`` ascending.

    Adds ``rank`` 1..k with no gaps and no shared ranks. Spark plans the
    ``rank <= k`` filter as a per-partition group limit before the shuffle.
    """
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(tie_break).asc())
    ranked = df.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k))


def top_ads_per_province(province_totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most clicked ads per date and province; lower ad id wins ties."""
    top = top_k_per_group(province_totals, ["date", "province"], "clicks", "ad_id", k)
    return top.select("date", "province", "ad_id", "clicks", F.col("rank").cast("int"))


def heavy_users(
    accepted: DataFrame,
    ms: Column | None = None,
    threshold: int = HEAVY_THRESHOLD,
    length_seconds: int = HEAVY_WINDOW_SECONDS,
    slide_seconds: int = HEAVY_SLIDE_SECONDS,
) -> DataFrame:
    """Users with more than ``threshold`` clicks per sliding window, stamped by window end."""
    panes = pane_counts(accepted, ["user_id"], F.col("ts_ms") if ms is None else ms, slide_seconds)
    return heavy_users_from_panes(panes, threshold, length_seconds, slide_seconds)


def heavy_users_from_panes(panes: DataFrame, threshold: int, length_seconds: int, slide_seconds: int) -> DataFrame:
    """The same from clicks per user and pane (user_id, pane, n)."""
    length = slides_per_window(length_seconds, slide_seconds)
    windows = windows_above(panes, "user_id", length, threshold)
    end = pane_time(F.col("window") + F.lit(length), slide_seconds)
    return windows.select("user_id", window_stamp(end).alias("timestr"), "clicks")


def latest_window_heavy_users(
    accepted: DataFrame,
    threshold: int = HEAVY_THRESHOLD,
    length_seconds: int = HEAVY_WINDOW_SECONDS,
    slide_seconds: int = HEAVY_SLIDE_SECONDS,
) -> DataFrame:
    """Heavy users of the newest window only, as a table overwritten each slide leaves it.

    The newest window is the one ending at the first slide boundary after the
    latest click; its result may well be empty.
    """
    length = slides_per_window(length_seconds, slide_seconds)
    newest = accepted.agg(F.max("ts_ms").alias("ms")).select(pane_number(F.col("ms"), slide_seconds).alias("pane"))
    last = newest.first()["pane"]
    if last is None:
        return heavy_users(accepted.limit(0), None, threshold, length_seconds, slide_seconds)
    # As a bound on the click's own time, the filter reaches the scan.
    start_ms = max((last + 1 - length) * slide_seconds * 1000, -(2**63))
    per_user = accepted.where(F.col("ts_ms") >= F.lit(start_ms)).groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    stamp = window_stamp(pane_time(F.lit(last + 1), slide_seconds))
    return per_user.where(F.col("clicks") > F.lit(threshold)).select("user_id", stamp.alias("timestr"), "clicks")


def sliding_ad_clicks(
    accepted: DataFrame,
    length_seconds: int = HEAVY_WINDOW_SECONDS,
    slide_seconds: int = HEAVY_SLIDE_SECONDS,
) -> DataFrame:
    """Clicks and distinct users per ad and sliding event-time window.

    Counting per (ad, user, window) first means the distinct-user count is a
    plain count of pre-aggregated rows. Windows get rows of their own only at
    the end, when all clicks are counted.
    """
    length = slides_per_window(length_seconds, slide_seconds)
    panes = pane_counts(accepted, ["ad_id", "user_id"], F.col("ts_ms"), slide_seconds)
    per_user, size = window_groups(panes, ["ad_id", "user_id"], length)
    clicks = [F.sum(f"w{place}").alias(f"clicks{place}") for place in range(size)]
    users = [F.count(f"w{place}").alias(f"users{place}") for place in range(size)]
    groups = per_user.groupBy("ad_id", "group").agg(*clicks, *users)
    counted = [F.struct(F.col(f"clicks{place}").alias("clicks"), F.col(f"users{place}").alias("users")) for place in range(size)]
    per_ad = each_window(groups, ["ad_id"], counted)
    end = pane_time(F.col("window") + F.lit(length), slide_seconds)
    return per_ad.select("ad_id", window_stamp(end).alias("timestr"), "clicks", "users")


def approx_daily_ad_reach(accepted: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Clicks and distinct users per UTC event date and ad.

    By default the user count is exact, from two hash aggregations: clicks per
    (date, ad, user), then per (date, ad). Both combine map-side, so a hot ad
    or user adds no skew, and no per-group sketch buffer is held. With
    ``relative_sd`` the count is a HyperLogLog++ estimate instead; note that
    Spark's sketch has no exact small-count mode, so groups of a few users can
    be off by one or two.
    """
    day = utc_day_text(F.col("ts_ms")).alias("date")
    if relative_sd is None:
        per_user = accepted.groupBy(day, "ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
        return per_user.groupBy("date", "ad_id").agg(
            F.sum("n").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("users")
        )
    users = F.approx_count_distinct("user_id", relative_sd)
    reach = accepted.groupBy(day, "ad_id").agg(F.count(F.lit(1)).alias("clicks"), users.alias("users"))
    return reach.select(
        "date", "ad_id", "clicks", F.least(F.greatest(F.col("users"), F.lit(1)), F.col("clicks")).alias("users")
    )


def daily_province_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks, distinct users, distinct ads and late arrivals per date and province.

    ``clicks`` must carry ``arrival_ts``; a click is late when its message
    arrived on a later UTC date than the click itself.
    """
    day_ms = F.lit(86_400_000)
    click_day = F.floor(F.col("ts_ms") / day_ms)
    arrival_day = F.floor(F.unix_millis(F.col("arrival_ts")) / day_ms)
    return clicks.groupBy(utc_day_text(F.col("ts_ms")).alias("date"), "province").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("ad_id").alias("ads"),
        F.count_if(arrival_day > click_day).alias("late"),
    )


def filter_outcomes(clicks: DataFrame, stored_bans: DataFrame) -> DataFrame:
    """Per UTC event date and province: clicks, and how many each filter removed.

    ``stored_ban_clicks`` are clicks of users on the stored blacklist,
    ``new_ban_clicks`` clicks at or after a new ban, and ``accepted_clicks`` the
    rest; the three add up to ``clicks``. One aggregation over the parsed clicks
    with two per-user lookups (the stored list and the new ban times).
    """
    listed = (
        stored_bans.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        .withColumn("_listed", F.lit(True))
    )
    flagged = clicks.join(listed, "user_id", "left")
    allowed = flagged.where(F.col("_listed").isNull()).select(*clicks.columns)
    bans = ban_panes(allowed).select("user_id", "last_pane")
    joined = flagged.join(bans, "user_id", "left")
    is_listed = F.col("_listed").isNotNull()
    newly_banned = ~is_listed & is_banned()
    return joined.groupBy(utc_day_text(F.col("ts_ms")).alias("date"), "province").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(is_listed).alias("stored_ban_clicks"),
        F.count_if(newly_banned).alias("new_ban_clicks"),
        F.count_if(~is_listed & ~newly_banned).alias("accepted_clicks"),
    )


def arrival_delay_profile(accepted: DataFrame) -> DataFrame:
    """Per UTC event date and province: accepted clicks by how late their message arrived.

    ``accepted`` must carry ``arrival_ts``. The delay is arrival minus event
    time in milliseconds, computed exactly (no 64-bit overflow on odd times):
    ``early`` (arrived before the event time), ``within_1m``, ``within_1h``,
    ``within_24h`` and ``later``; ``max_delay_ms`` is the largest delay. This is
    the profile to read before choosing a streaming watermark.
    """
    wide = "decimal(21,0)"
    delay = F.unix_millis(F.col("arrival_ts")).cast(wide) - F.col("ts_ms").cast(wide)
    minute, hour, day = 60_000, 3_600_000, 86_400_000
    return (
        accepted.withColumn("_delay", delay)
        .groupBy(utc_day_text(F.col("ts_ms")).alias("date"), "province")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count_if(F.col("_delay") < 0).alias("early"),
            F.count_if(F.col("_delay").between(0, minute)).alias("within_1m"),
            F.count_if((F.col("_delay") > minute) & (F.col("_delay") <= hour)).alias("within_1h"),
            F.count_if((F.col("_delay") > hour) & (F.col("_delay") <= day)).alias("within_24h"),
            F.count_if(F.col("_delay") > day).alias("later"),
            F.max("_delay").try_cast("bigint").alias("max_delay_ms"),
        )
    )


def ban_impact(allowed: DataFrame, bans: DataFrame) -> DataFrame:
    """Per newly banned user: what the ban kept and what it removed.

    ``allowed`` are the clicks left after the stored blacklist and ``bans`` the
    output of ``ban_panes``. Returns ``user_id, banned_at,
    window_clicks`` (the count of the window that banned the user),
    ``kept_clicks`` (before the ban), ``removed_clicks`` (at or after it) and
    ``removed_ads`` (distinct ads among the removed clicks). A hot user's clicks
    are combined map-side before the per-user shuffle.
    """
    dated = bans.select("user_id", "last_pane", ban_time(), F.col("clicks").alias("window_clicks"))
    joined = allowed.join(dated, "user_id")
    removed = is_banned()
    return joined.groupBy("user_id", "banned_at", "window_clicks").agg(
        F.count_if(~removed).alias("kept_clicks"),
        F.count_if(removed).alias("removed_clicks"),
        F.countDistinct(F.when(removed, F.col("ad_id"))).alias("removed_ads"),
    )
