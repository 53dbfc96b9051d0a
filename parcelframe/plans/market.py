"""Market reports over the raw ads table.

Each report is a declarative plan: built-in aggregates with partial
(map-side) aggregation, windows over small pre-aggregated series, and
broadcastable dimensions.  Text normalisation that Spark lacks (Unicode NFC,
diacritic folding) runs as Arrow-batched pandas UDFs on the needed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.functions.dates import week_start_monday
from parcelframe.functions.numeric import exact_mean, exact_sum, is_missing, mean_half_up, nan_to_null, scaled_units
from parcelframe.functions.text import mentions_phrase_in_any, normalized_account, normalized_subject, phone_mentions
from parcelframe.operators.clean import analysis_rows
from parcelframe.operators.components import connected_components
from parcelframe.operators.quantiles import exact_median
from parcelframe.operators.ranking import top_k_with_ties
from parcelframe.operators.spatial import nearest_within
from parcelframe.session import ensure_checkpoint_dir
from parcelframe.sources.tables import ListingTables


def _raw(spark: SparkSession, base: str) -> DataFrame:
    """Lazy handles on the listing tables stored under ``base``, from the tables stored under ``base``."""
    return ListingTables(spark, base).raw_ads()


# ---------------------------------------------------------------- ad histories

def price_history(raw: DataFrame) -> DataFrame:
    """Each distinct (ad, day, price) in time order with the change from the previous price."""
    d = raw.where(F.col("ad_id").isNotNull() & F.col("price").isNotNull()).select("ad_id", "list_time", "price").distinct()
    w = Window.partitionBy("ad_id").orderBy("list_time", "price")
    prev = F.lag("price").over(w)
    return d.select("ad_id", "list_time", "price", prev.alias("previous_price")).withColumn(
        "change_pct", F.try_divide(100.0 * (F.col("price") - F.col("previous_price")), F.col("previous_price")))


def price_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct (ad, day, price) in time order with the change from the previous price.

    Reads the tables stored under ``base``.
    """
    return price_history(_raw(spark, base))


def lifetimes(raw: DataFrame) -> DataFrame:
    """One row per ad: first and last day, versions, stored rows, first and last price.

    One grouped aggregate: the first price is the minimum of
    (day, price missing, price) and the last the maximum of
    (day, price present, price), so no second pass is needed.
    """
    r = raw.where(F.col("ad_id").isNotNull())
    first = F.min(F.struct("list_time", F.col("price").isNull().alias("m"), "price"))
    last = F.max(F.struct("list_time", F.col("price").isNotNull().alias("p"), "price"))
    return r.groupBy("ad_id").agg(
        F.min("list_time").alias("first_day"),
        F.max("list_time").alias("last_day"),
        F.countDistinct("list_time").alias("versions"),
        F.count(F.lit(1)).alias("raw_rows"),
        first["price"].alias("first_price"),
        last["price"].alias("last_price"),
    )


def ad_lifetime(spark: SparkSession, base: str) -> DataFrame:
    """One row per ad: first and last day, versions, stored rows, first and last price.

    Reads the tables stored under ``base``.
    """
    return lifetimes(_raw(spark, base))


def first_and_returning(raw: DataFrame) -> DataFrame:
    """Per listing day: ads seen for the first time and ads seen on an earlier day."""
    days = raw.where(F.col("ad_id").isNotNull()).select("ad_id", "list_time").distinct()
    first = days.groupBy("ad_id").agg(F.min("list_time").alias("first_day"))
    j = days.join(first, "ad_id")
    return j.groupBy("list_time").agg(
        F.sum((F.col("list_time") == F.col("first_day")).cast("bigint")).alias("new_ads"),
        F.sum((F.col("list_time") > F.col("first_day")).cast("bigint")).alias("returning_ads"),
    )


def new_vs_returning_ads(spark: SparkSession, base: str) -> DataFrame:
    """Per listing day: ads seen for the first time and ads seen on an earlier day.

    Reads the tables stored under ``base``.
    """
    return first_and_returning(_raw(spark, base))


def active_inventory(raw: DataFrame, max_age_days: int = 29) -> DataFrame:
    """Ads on the market per day and district: latest listing at most ``max_age_days`` old.

    Each version of an ad (its rows of one day, per district) is active from
    its day until the day before the ad's next version, at most
    ``max_age_days`` later.  Versions become +1/-1 events per district and
    day, summed over a per-district running window: the work is one pass over
    the ads plus a series as long as the calendar, never a per-day explosion.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    v = raw.where(F.col("ad_id").isNotNull()).select("ad_id", "list_time", "area_v2").distinct().checkpoint()
    days = v.select("ad_id", "list_time").distinct()
    nxt = days.withColumn("next_day", F.lead("list_time").over(Window.partitionBy("ad_id").orderBy("list_time")))
    spans = v.join(nxt, ["ad_id", "list_time"]).withColumn(
        "end_day", F.least(F.date_add("list_time", max_age_days),
                           F.coalesce(F.date_sub("next_day", 1), F.date_add("list_time", max_age_days))))
    events = (spans.select("area_v2", F.col("list_time").alias("day"), F.lit(1).alias("delta"))
              .unionByName(spans.select("area_v2", F.date_add("end_day", 1).alias("day"), F.lit(-1).alias("delta")))
              .groupBy("area_v2", "day").agg(F.sum("delta").alias("delta"))).checkpoint()
    bounds = raw.select(F.min("list_time").alias("lo"), F.max("list_time").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    starts = events.groupBy("area_v2").agg(F.min("day").alias("first"))
    spine = starts.select("area_v2", F.explode(F.sequence(F.greatest(F.col("first"), lo), hi)).alias("day"))
    series = spine.join(events, ["area_v2", "day"], "left").withColumn(
        "active", F.sum(F.coalesce("delta", F.lit(0))).over(
            Window.partitionBy("area_v2").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    pre = (events.where(F.col("day") < lo).groupBy("area_v2").agg(F.sum("delta").alias("carry")))
    out = series.join(pre, "area_v2", "left").withColumn("active", F.col("active") + F.coalesce("carry", F.lit(0)))
    return out.where(F.col("active") > 0).select(F.col("day").alias("list_time"), "area_v2",
                                                 F.col("active").cast("bigint").alias("active_ads"))


def active_inventory_daily(spark: SparkSession, base: str) -> DataFrame:
    """Ads on the market per day and district: latest listing at most ``max_age_days`` old.

    Reads the tables stored under ``base``.
    """
    return active_inventory(_raw(spark, base))


# ------------------------------------------------------------- duplicates

def relisted_pairs(raw: DataFrame) -> DataFrame:
    """Pairs of different ad ids with the same account, subject, place, category and size.

    Rows are first reduced to distinct (match key, ad id); the self-join then
    pairs ids within a key only, and adaptive execution splits a hot key.
    """
    acct = normalized_account("account_id")
    subj = normalized_subject("subject")
    size1 = F.round(nan_to_null("size"), 1)
    candidates = (raw.where(F.col("ad_id").isNotNull())
                  .select("ad_id", acct.alias("acct"), "subject", "area_v2", "ward", "category", size1.alias("size1"))
                  .where("acct IS NOT NULL AND size1 IS NOT NULL AND subject IS NOT NULL"))
    ensure_checkpoint_dir(raw.sparkSession)
    first = raw.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.min("list_time").alias("first_day"))
    # each keyed ad carries its first day, so the pair join needs no lookups afterwards
    keyed = (candidates.select("ad_id", "acct", subj.alias("subj"), "area_v2", "ward", "category", "size1")
             .where("subj IS NOT NULL").distinct().join(first, "ad_id").checkpoint())
    keys = ["acct", "subj", "area_v2", "ward", "category", "size1"]
    a = keyed.select(*keys, F.col("ad_id").alias("ad_id_a"), F.col("first_day").alias("first_day_a"))
    b = keyed.select(*keys, F.col("ad_id").alias("ad_id_b"), F.col("first_day").alias("first_day_b"))
    return (a.join(b, keys).where(F.col("ad_id_a") < F.col("ad_id_b"))
            .select("ad_id_a", "ad_id_b", "first_day_a", "first_day_b").distinct())


def relisted_ads(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of different ad ids with the same account, subject, place, category and size.

    Reads the tables stored under ``base``.
    """
    return relisted_pairs(_raw(spark, base))


def duplicate_clusters(raw: DataFrame) -> DataFrame:
    """Clusters of ads linked by a shared (ward, normalised subject), transitively."""
    texts = raw.where(F.col("ad_id").isNotNull() & F.col("subject").isNotNull())
    links = texts.select("ad_id", "ward", normalized_subject("subject").alias("subj")).where("subj IS NOT NULL")
    comp = connected_components(links, "ad_id", ["ward", "subj"]).checkpoint()
    # stored before the join, so that adaptive execution can split a very large cluster
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).where("cluster_size >= 2").checkpoint()
    return comp.join(sizes, "component").select(
        "ad_id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def duplicate_ad_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of ads linked by a shared (ward, normalised subject), transitively.

    Reads the tables stored under ``base``.
    """
    return duplicate_clusters(_raw(spark, base))


# ---------------------------------------------------------------- prices

def outliers(raw: DataFrame, k: float = 5 * 1.4826) -> DataFrame:
    """Rows whose price per m2 lies more than ``k`` scaled MADs from its district-category median.

    Medians are exact and computed without holding a whole district-category in one task.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    rows = raw.where(~is_missing("price_million_per_m2")).dropDuplicates()
    # the distinct rows feed both medians and the final filter: materialise them once
    x = rows.select("ad_id", "list_time", "area_v2", "category", "price_million_per_m2").checkpoint()
    keys = ["area_v2", "category"]
    med = exact_median(x, keys, "price_million_per_m2", "median_price_per_m2").checkpoint()
    dev = x.join(med, keys).withColumn("absdev", F.abs(F.col("price_million_per_m2") - F.col("median_price_per_m2")))
    mad = exact_median(dev, keys, "absdev", "mad")
    return (dev.join(mad, ["area_v2", "category"])
            .where((F.col("mad") > 0) & (F.col("absdev") > k * F.col("mad")))
            .select("ad_id", "list_time", "area_v2", "category", "price_million_per_m2", "median_price_per_m2", "mad"))


def price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose price per m2 lies more than ``k`` scaled MADs from its district-category median.

    Reads the tables stored under ``base``.
    """
    return outliers(_raw(spark, base))


def histogram(raw: DataFrame, width: float = 10.0) -> DataFrame:
    """Distinct raw rows per category and price-per-m2 bucket of ``width`` million."""
    rows = raw.where(~is_missing("price_million_per_m2")).dropDuplicates()
    b = (F.floor(F.col("price_million_per_m2") / width) * width).cast("double")
    return rows.groupBy("category", b.alias("bucket_low")).agg(F.count(F.lit(1)).alias("rows"))


def price_per_m2_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows per category and price-per-m2 bucket of ``width`` million.

    Reads the tables stored under ``base``.
    """
    return histogram(_raw(spark, base))


def district_daily(raw: DataFrame) -> DataFrame:
    """District, day and category averages over cleaned distinct rows, skipping missing measures."""
    c = analysis_rows(raw)
    return c.groupBy("area_v2", "list_time", "category").agg(
        F.countDistinct("ad_id").alias("ads"),
        mean_half_up(scaled_units("price", 3), 3, 2).alias("average_price"),
        mean_half_up(scaled_units("price_million_per_m2", 2), 2, 2).alias("average_price_per_m2"),
        mean_half_up(scaled_units("size", 2), 2, 2).alias("average_size"),
    )


def district_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """District, day and category averages over cleaned distinct rows, skipping missing measures.

    Reads the tables stored under ``base``.
    """
    return district_daily(_raw(spark, base))


def weekly_trend(raw: DataFrame) -> DataFrame:
    """Weekly mean price per m2 per district and category, with the change from the prior week."""
    c = analysis_rows(raw).withColumn("week_start", week_start_monday("list_time"))
    wk = c.groupBy("area_v2", "category", "week_start").agg(
        F.countDistinct("ad_id").alias("ads"),
        exact_mean("price_million_per_m2", 2).alias("mean_price_per_m2"))
    w = Window.partitionBy("area_v2", "category").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.last("mean_price_per_m2", ignorenulls=True).over(w)
    return wk.withColumn("change_pct", F.try_divide(100.0 * (F.col("mean_price_per_m2") - prior), prior))


def weekly_district_price_trend(spark: SparkSession, base: str) -> DataFrame:
    """Weekly mean price per m2 per district and category, with the change from the prior week.

    Reads the tables stored under ``base``.
    """
    return weekly_trend(_raw(spark, base))


def monthly_trend(ads: DataFrame) -> DataFrame:
    """Monthly mean price per m2 per district and category, with the change from the same month a year earlier."""
    monthly = (analysis_rows(ads).groupBy("area_v2", "category", F.trunc("list_time", "month").alias("month"))
               .agg(F.countDistinct("ad_id").alias("ads"), exact_mean("price_million_per_m2", 2).alias("mean_price_per_m2")))
    year_ago = monthly.select("area_v2", "category", F.add_months("month", 12).alias("month"),
                              F.col("mean_price_per_m2").alias("year_ago_mean"))
    change = F.try_divide(100.0 * (F.col("mean_price_per_m2") - F.col("year_ago_mean")), F.col("year_ago_mean"))
    return monthly.join(year_ago, ["area_v2", "category", "month"], "left").withColumn("change_pct", change)


def monthly_district_price_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly prices per district and category over the raw and the archived ads stored under ``base``."""
    tables = ListingTables(spark, base)
    archive = tables.table("ads_archive")
    return monthly_trend(tables.raw_ads().select(*archive.columns).unionByName(archive))


def rolling_ward_price(raw: DataFrame, days: int = 7) -> DataFrame:
    """Rows and mean price per m2 over the last ``days`` days, per ward and listing day."""
    c = analysis_rows(raw)
    daily = c.groupBy("area_v2", "ward", "list_time").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("price_million_per_m2", 2).alias("s"),
        F.count("price_million_per_m2").alias("c"))
    w = (Window.partitionBy("area_v2", "ward").orderBy(F.unix_date("list_time"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("area_v2", "ward", "list_time",
                        F.sum("n").over(w).alias("rows_7d"),
                        (F.sum("s").over(w).cast("double") / F.sum("c").over(w)).alias("avg_price_per_m2_7d"))


def rolling_7day_ward_price(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mean price per m2 over the last ``days`` days, per ward and listing day.

    Reads the tables stored under ``base``.
    """
    return rolling_ward_price(_raw(spark, base))


def grid_density(raw: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Distinct ads and mean price per m2 per grid cell and category."""
    c = analysis_rows(raw)
    return c.groupBy(F.floor(F.col("latitude") * cells_per_degree).cast("bigint").alias("cell_lat"),
                     F.floor(F.col("longitude") * cells_per_degree).cast("bigint").alias("cell_lon"),
                     "category").agg(
        F.countDistinct("ad_id").alias("ads"), exact_mean("price_million_per_m2", 2).alias("mean_price_per_m2"))


def geo_grid_density(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ads and mean price per m2 per grid cell and category.

    Reads the tables stored under ``base``.
    """
    return grid_density(_raw(spark, base))


def comparables(served: DataFrame, k: int = 5, radius_m: float = 1000.0) -> DataFrame:
    """Each served ad's ``k`` nearest served ads of its category within ``radius_m``."""
    pts = served.where("ad_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
                       "AND NOT isnan(latitude) AND NOT isnan(longitude)")
    w = Window.partitionBy("ad_id").orderBy(F.col("list_time").desc(), "latitude", "longitude")
    latest = pts.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    nn = nearest_within(latest, "ad_id", "category", k, radius_m)
    return nn.select(F.col("id").alias("ad_id"), "rank", F.col("nid").alias("neighbour_ad_id"), "distance_m")


def comparable_listings(spark: SparkSession, base: str) -> DataFrame:
    """Each served ad's ``k`` nearest served ads of its category within ``radius_m``.

    Reads the tables stored under ``base``.
    """
    return comparables(ListingTables(spark, base).house_served())


# ---------------------------------------------------------- places and accounts

def latest_wards(wards: DataFrame) -> DataFrame:
    """One ward_info row per (area_v2, ward): latest update, then larger population, then smaller name."""
    w = Window.partitionBy("area_v2", "ward").orderBy(
        F.col("updated_at").desc(), F.col("population").desc_nulls_last(), F.col("ward_name").asc())
    return wards.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def ward_summary_info(raw: DataFrame, wards: DataFrame) -> DataFrame:
    """Daily distinct ads per ward with the ward's name, population and ads per 10k residents."""
    s = raw.groupBy("area_v2", "ward", "list_time").agg(F.countDistinct("ad_id").alias("ads"))
    dim = latest_wards(wards).select("area_v2", "ward", "ward_name", "population")
    j = s.join(dim, ["area_v2", "ward"], "left")
    return j.withColumn("ads_per_10k", F.when(F.col("population") != 0,
                                              F.col("ads") * 10000.0 / F.col("population")))


def ward_summary_with_info(spark: SparkSession, base: str) -> DataFrame:
    """Daily distinct ads per ward with the ward's name, population and ads per 10k residents.

    Reads the tables stored under ``base``.
    """
    t = ListingTables(spark, base)
    return ward_summary_info(t.raw_ads(), t.ward_info())


def top_wards(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` wards with the most distinct ads on each day, ties at the cut kept."""
    s = raw.groupBy("list_time", "area_v2", "ward").agg(F.countDistinct("ad_id").alias("ads"))
    return top_k_with_ties(s, ["list_time"], "ads", k)


def top_wards_daily(spark: SparkSession, base: str) -> DataFrame:
    """The ``k`` wards with the most distinct ads on each day, ties at the cut kept.

    Reads the tables stored under ``base``.
    """
    return top_wards(_raw(spark, base))


def top_agencies(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most distinct ads in each district, ties at the cut kept."""
    a = raw.select("area_v2", "ad_id", normalized_account("account_id").alias("account_id")) \
           .where("account_id IS NOT NULL")
    s = a.groupBy("area_v2", "account_id").agg(F.countDistinct("ad_id").alias("ads"))
    return top_k_with_ties(s, ["area_v2"], "ads", k)


def top_agencies_by_district(spark: SparkSession, base: str) -> DataFrame:
    """The ``k`` accounts with the most distinct ads in each district, ties at the cut kept.

    Reads the tables stored under ``base``.
    """
    return top_agencies(_raw(spark, base))


def category_mix(raw: DataFrame) -> DataFrame:
    """Share of each category among a district's distinct ads."""
    d = raw.where(F.col("ad_id").isNotNull()).select("area_v2", "category", "ad_id").distinct()
    per = d.groupBy("area_v2", "category").agg(F.count(F.lit(1)).alias("ads"))
    tot = d.select("area_v2", "ad_id").distinct().groupBy("area_v2").agg(F.count(F.lit(1)).alias("total"))
    return per.join(tot, "area_v2").select("area_v2", "category", "ads",
                                           (F.col("ads") / F.col("total")).alias("share"))


def category_mix_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Share of each category among a district's distinct ads, from the tables stored under ``base``."""
    return category_mix(_raw(spark, base))


def account_activity(raw: DataFrame) -> DataFrame:
    """Per normalised account and day: distinct ads, districts and stored rows."""
    a = raw.select(normalized_account("account_id").alias("account_id"), "list_time", "ad_id", "area_v2") \
           .where("account_id IS NOT NULL")
    return a.groupBy("account_id", "list_time").agg(
        F.countDistinct("ad_id").alias("ads"), F.countDistinct("area_v2").alias("districts"),
        F.count(F.lit(1)).alias("raw_rows"))


def account_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised account and day: distinct ads, districts and stored rows.

    Reads the tables stored under ``base``.
    """
    return account_activity(_raw(spark, base))


# ----------------------------------------------------------------- text

def legal_mentions(raw: DataFrame, phrase: str = "so hong") -> DataFrame:
    """Share of a district's ads whose subject or body mentions ``phrase``, diacritics ignored."""
    r = raw.where(F.col("ad_id").isNotNull())
    flagged = r.select("ad_id", mentions_phrase_in_any(["subject", "body"], phrase).alias("m"))
    per_ad = flagged.groupBy("ad_id").agg(F.max(F.col("m").cast("int")).alias("m"))
    places = r.select("area_v2", "ad_id").distinct().join(per_ad, "ad_id")
    return places.groupBy("area_v2").agg(
        F.count(F.lit(1)).alias("ads"), F.sum("m").cast("bigint").alias("mentioning_ads")
    ).withColumn("share", F.col("mentioning_ads") / F.col("ads"))


def legal_document_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Share of a district's ads whose subject or body mentions ``phrase``, diacritics ignored.

    Reads the tables stored under ``base``.
    """
    return legal_mentions(_raw(spark, base))


def phone_exposures(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose body exposes a phone number, with the number of mentions."""
    m = raw.withColumn("mentions", phone_mentions("body")).where(F.col("mentions") > 0)
    return m.dropDuplicates().select("ad_id", "list_time", "mentions")


def phone_number_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows whose body exposes a phone number, with the number of mentions.

    Reads the tables stored under ``base``.
    """
    return phone_exposures(_raw(spark, base))
