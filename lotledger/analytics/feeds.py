"""Reports on feeds and their captures.

A feed is one office's listings on one site, and a capture is a distinct file name and timestamp.
Ordering and filtering run on a capture-level table that is then joined back to the history rows,
so a large feed or capture never ends up in a single window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.reports import latest_capture_date, get_latest_capture_time
from lotledger.functions.amounts import effective_price
from lotledger.functions.files import feed_of
from lotledger.functions.plates import bare_plate, has_number
from lotledger.functions.times import week_start
from lotledger.operators.components import connected_components
from lotledger.operators.joins import lookup_join
from lotledger.operators.ranking import top_k_per_group
from lotledger.operators.sequences import with_previous
from lotledger.schemas import AMOUNT_FIELDS, CAPTURE_KEY
from lotledger.session import materialize, task_count

_ROWS_PER_PART = 20_000
_ROWS_PER_TASK = 1_000_000


def capture_changes(history: DataFrame) -> DataFrame:
    """Build a change log of listings added, removed or updated since each feed's previous capture."""
    rows = history.withColumn("price", effective_price())
    captures = history.groupBy(*CAPTURE_KEY).agg(F.count("*").alias("listings"))
    capture_pairs = materialize(_with_previous_capture(captures))
    unmatched = _diff_captures(
        rows, capture_pairs, ["plate_number", "listing_type", "price", "offers_number"]
    )
    side, net_change = F.col("side"), F.sum("side")
    change_type = (
        F.when(net_change > 0, "listed")
        .when(net_change < 0, "delisted")
        .otherwise("changed")
    )
    changes = unmatched.groupBy(
        "source_file", "scraped_at", "part", "plate_number"
    ).agg(
        change_type.alias("change"),
        F.max(F.when(side < 0, F.col("price"))).alias("old_price"),
        F.max(F.when(side > 0, F.col("price"))).alias("new_price"),
    )
    return changes.select(feed_of().alias("feed"), "*").drop("part")


def find_unchanged_captures(history: DataFrame) -> DataFrame:
    """Find captures identical to their feed's previous capture, ignoring the time remaining.

    Fingerprints rule out nearly all captures; the remaining candidates are compared row by row.
    """
    compare_columns = ["plate_number", "listing_type", *AMOUNT_FIELDS]
    captures = history.groupBy(*CAPTURE_KEY).agg(
        F.count("*").alias("listings"),
        F.bit_xor(F.xxhash64(*compare_columns)).alias("fingerprint"),
    )
    capture_pairs = _with_previous_capture(captures)
    candidates = materialize(
        capture_pairs.filter(F.col("fingerprint") == F.col("previous.fingerprint"))
    )
    unchanged = candidates.join(
        _diff_captures(history, candidates, compare_columns),
        list(CAPTURE_KEY),
        "left_anti",
    )
    previous_file = F.col("previous.source_file").alias("previous_file")
    return unchanged.select("source_file", "scraped_at", previous_file, "listings")


def find_capture_gaps(history: DataFrame) -> DataFrame:
    """Find date ranges with no captures for each feed. Open gaps end at the latest capture date."""
    feed_dates = history.select(feed_of().alias("feed"), "scraped_date").distinct()
    next_date = F.lead("scraped_date").over(
        Window.partitionBy("feed").orderBy("scraped_date")
    )
    gaps = feed_dates.withColumn("resumed", next_date).withColumn(
        "gap_end", F.coalesce(F.date_sub("resumed", 1), latest_capture_date(history))
    )
    return gaps.select(
        "feed",
        F.date_add("scraped_date", 1).alias("gap_start"),
        "gap_end",
        F.datediff("gap_end", "scraped_date").alias("missing_days"),
        F.col("resumed").isNull().alias("is_open"),
    ).filter(F.col("missing_days") > 0)


def get_latest_snapshot_per_feed(history: DataFrame) -> DataFrame:
    """Return the listings in each feed's latest capture, however old, with its age in days."""
    recency_rank = F.rank().over(
        Window.partitionBy("feed").orderBy(F.desc("scraped_at"))
    )
    latest_captures = (
        _get_distinct_captures(history)
        .withColumn("feed", feed_of())
        .withColumn("recency", recency_rank)
        .filter(F.col("recency") == 1)
        .drop("recency")
    )
    listings = history.select(
        *CAPTURE_KEY,
        "plate_number",
        "listing_type",
        effective_price().alias("price"),
        F.datediff(latest_capture_date(history), "scraped_date").alias("age_days"),
    )
    return lookup_join(
        listings, latest_captures, CAPTURE_KEY, salt_by=["plate_number"]
    ).select(
        "feed",
        "source_file",
        "plate_number",
        "listing_type",
        "scraped_at",
        "price",
        "age_days",
    )


def build_weekly_market_snapshots(history: DataFrame) -> DataFrame:
    """Build weekly snapshots from each feed's latest capture as of the start of every Monday."""
    just_before_capture = F.col("scraped_at") - F.expr("INTERVAL 1 MICROSECOND")
    next_monday = F.lead("first_monday").over(
        Window.partitionBy("feed").orderBy("first_monday")
    )
    final_monday = week_start(get_latest_capture_time(history).scalar())
    validity_intervals = (
        _get_distinct_captures(history)
        .groupBy(
            feed_of().alias("feed"),
            (week_start(just_before_capture) + 7).alias("first_monday"),
        )
        .agg(F.max(F.struct(*CAPTURE_KEY)).alias("capture"))
        .withColumn("last_monday", next_monday - 7)
        .withColumn("last_monday", F.coalesce("last_monday", final_monday))
        .filter(F.col("first_monday") <= F.col("last_monday"))
        .select("capture.*", "feed", "first_monday", "last_monday")
    )
    price = effective_price().alias("price")
    listings = history.select(*CAPTURE_KEY, "plate_number", "listing_type", price)
    mondays = F.sequence("first_monday", "last_monday", F.expr("INTERVAL 7 DAYS"))
    return lookup_join(
        listings, validity_intervals, CAPTURE_KEY, salt_by=["plate_number"]
    ).select(
        F.explode(mondays).alias("as_of"),
        "feed",
        "plate_number",
        "listing_type",
        "scraped_at",
        "price",
    )


def find_linked_feed_groups(
    history: DataFrame, max_feeds_per_plate: int = 4
) -> DataFrame:
    """Find connected components of feeds linked by shared plates, directly or transitively.

    Plates listed by more than ``max_feeds_per_plate`` feeds are treated as adverts and add no edges.
    """
    feed_plates = materialize(
        history.select(feed_of().alias("feed"), bare_plate().alias("plate")).distinct()
    )
    # Collecting one feed over the limit is enough to detect an advert.
    edges = (
        top_k_per_group(
            feed_plates.filter(has_number()),
            ["plate"],
            ["feed"],
            max_feeds_per_plate + 1,
        )
        .groupBy("plate")
        .agg(F.collect_list("feed").alias("feeds"))
        .filter(F.size("feeds") <= max_feeds_per_plate)
        .select(F.array_min("feeds").alias("node"), F.explode("feeds").alias("other"))
    )
    components = connected_components(edges).withColumnRenamed("node", "feed")
    members = materialize(
        feed_plates.select("feed")
        .distinct()
        .join(components, "feed", "left")
        .withColumn("component", F.coalesce("component", "feed"))
    )
    groups = members.groupBy("component").agg(
        F.min("feed").alias("group_feed"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], salt_by=["feed"]).drop(
        "component"
    )


def _get_distinct_captures(history: DataFrame) -> DataFrame:
    return history.select(*CAPTURE_KEY).distinct()


def _with_previous_capture(captures: DataFrame) -> DataFrame:
    """Add the feed's prior capture as a ``previous`` struct, dropping each feed's first capture."""
    with_feed = captures.withColumn("feed", feed_of())
    lagged = with_previous(
        with_feed, ["feed"], CAPTURE_KEY, week_start("scraped_at"), captures.columns
    )
    return lagged.filter(F.col("previous").isNotNull())


def _diff_captures(
    rows: DataFrame, capture_pairs: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return rows found only in the current (``side`` 1) or previous (-1) capture of each pair.

    Both captures of a pair are co-partitioned, with large pairs bucketed by plate hash (``part``).
    Co-locating their rows improves compression and avoids another shuffle by plate.
    """
    current, previous = (
        F.struct(
            *[F.col(prefix + name).alias(name) for name in CAPTURE_KEY],
            F.lit(side).alias("side"),
        )
        for prefix, side in (("", 1), ("previous.", -1))
    )
    pair_key = {f"step_{name}": F.col(name) for name in CAPTURE_KEY}
    pair_row_count = F.col("listings") + F.col("previous.listings")
    num_buckets = F.ceil(pair_row_count / _ROWS_PER_PART).alias("parts")
    pair_sides = capture_pairs.withColumns(pair_key).select(
        *pair_key, num_buckets, F.inline(F.array(current, previous))
    )
    tagged_rows = lookup_join(
        rows.select(*CAPTURE_KEY, *compare_columns),
        pair_sides,
        CAPTURE_KEY,
        salt_by=compare_columns,
    ).select(
        *[F.col(f"step_{name}").alias(name) for name in CAPTURE_KEY],
        F.pmod(F.xxhash64("plate_number"), "parts").alias("part"),
        "side",
        *compare_columns,
    )
    total_rows = capture_pairs.agg(F.sum(pair_row_count)).first()[0] or 0
    return (
        tagged_rows.repartition(
            task_count(rows.sparkSession, total_rows, _ROWS_PER_TASK),
            *CAPTURE_KEY,
            "part",
        )
        .groupBy(*CAPTURE_KEY, "part", *compare_columns)
        .agg(F.sum("side").alias("side"))
        .filter(F.col("side") != 0)
    )
