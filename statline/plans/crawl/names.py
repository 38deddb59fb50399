"""Display name history for each account, with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, sequence, when

from statline.functions.text import trim
from statline.functions.times import SECONDS_PER_HOUR, time_bucket
from statline.operators.ordered import with_preceding_aggregates, with_lag
from statline.operators.picking import max_row_per_key
from statline.operators.reuse import materialize
from statline.plans.crawl.profiles import parse_profile_names
from statline.sources.keyed import KeyedSlice
from statline.sources.store import Store

VERSION_KEY = ["url", "version_no"]


def name_sightings(profile_pages: DataFrame) -> DataFrame:
    """Return each fetch with its trimmed account name, which is null if missing."""
    return parse_profile_names(profile_pages).withColumn(
        "account_name", trim(col("account_name"))
    )


def deduplicate_name_sightings(sightings: DataFrame) -> DataFrame:
    """Drop null names and keep the row with the highest `profile_id` per URL and fetch time."""
    named = sightings.filter(col("account_name").isNotNull())
    return max_row_per_key(named, ["url", "fetched_at"], ["profile_id"])


def build_name_versions(sightings: DataFrame) -> DataFrame:
    """Group consecutive same-name fetches into versions. A URL's latest has a null `valid_to`."""
    name = col("account_name")
    fetched_at = col("fetched_at")
    window_args = (["url"], ["fetched_at"], time_bucket(fetched_at, SECONDS_PER_HOUR))
    lagged = with_lag(
        deduplicate_name_sightings(sightings), *window_args, previous_name=name
    )
    is_new_version = ~name.eqNullSafe(col("previous_name"))
    numbered = with_preceding_aggregates(
        lagged, *window_args, totals={"opened_before": is_new_version.cast("int")}
    )

    # The fetch that opens a version also closes the previous one.
    fetch_version = (col("opened_before") + is_new_version.cast("int")).cast("int")
    in_version = col("version_no") == fetch_version
    return (
        numbered.withColumn(
            "version_no",
            explode(sequence(col("opened_before").cast("int"), fetch_version)),
        )
        .filter(col("version_no") > 0)
        .groupBy(*VERSION_KEY)
        .agg(
            F.max(when(in_version, name)).alias("account_name"),
            F.min(fetched_at).alias("valid_from"),
            F.max(when(~in_version, fetched_at)).alias("valid_to"),
            count_if(in_version).alias("fetch_cnt"),
        )
    )


def merge_fetches(store: Store, profile_pages: DataFrame) -> None:
    """Incrementally merge fetches not yet in `name_sightings` into `name_history`.

    History is recomputed from the stored sightings for the affected URLs only, so a name change
    closes the current version and late-arriving fetches are still ordered correctly.
    """
    unprocessed_pages = store.unlisted("name_sightings", profile_pages, ["profile_id"])
    new_sightings = materialize(name_sightings(unprocessed_pages))
    affected_urls = new_sightings.select("url").distinct()
    existing = KeyedSlice(store, "name_sightings", affected_urls, like=new_sightings)
    sightings = existing.rows.unionByName(new_sightings)
    history = build_name_versions(sightings)
    store.commit(
        name_sightings=existing.replaced_by(sightings),
        name_history=KeyedSlice(
            store, "name_history", affected_urls, like=history
        ).replaced_by(history),
    )
