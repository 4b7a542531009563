"""Point-in-time filtering of web captures against a URL blocklist, using only DataFrame operations.

The blocklist is a change log. Each entry has a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``), a
``category``, ``listed_at`` and an optional ``expires_at``. The pattern ``example.com`` matches that domain and its
subdomains, while ``example.com/a`` matches only paths at or below ``/a``. Scheme, user, port, query and fragment are
ignored, and hosts are case-insensitive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from emberlake.llm.frames import nest_rows, unnest_rows
from emberlake.operators.hints import with_computed
from emberlake.scratch import Scratch, materialize
from emberlake.session import get_shuffle_partitions

# Group 1 captures the host and group 2 the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?(\[[^\]/]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"
_LANES_PER_PARTITION = 4


def filter_urls(
    captures: DataFrame, entries: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Flag each capture by matching its ``url`` against the entries that were active at its ``fetched_at``.

    If several active patterns match, the longest host takes precedence, then the longest path. All input columns are
    preserved. These columns are added or overwritten: ``blocked``, and the selected entry's ``pattern``, ``category``
    and ``listed_at``, which are null if nothing matches.

    A capture with no fetch time or no parseable host matches nothing and is not blocked. Duplicate rows and rows with a
    null or duplicate id are all kept and evaluated independently. An empty blocklist blocks nothing.
    """
    capture_key = struct(
        col(id_column).alias("id"), col("url").cast("string").alias("url"), "fetched_at"
    )
    captures = nest_rows(captures, capture=capture_key)
    with Scratch(captures.sparkSession, "urls") as scratch:
        intervals = scratch.keep(build_validity_intervals(entries))
        matches = _as_of_join(
            _build_probes(captures.select("capture"), intervals), intervals, scratch
        )
        best_matches = materialize(
            matches.groupBy("capture").agg(F.max("entry").alias("entry"))
        )
    return unnest_rows(
        captures.join(best_matches, "capture", "left"),
        blocked=col("entry.action").eqNullSafe("block"),
        pattern=col("entry.pattern"),
        category=col("entry.category"),
        listed_at=col("entry.valid_from"),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to ``[valid_from, valid_to)`` intervals, with a null ``valid_to`` for open-ended ones.

    An interval ends when its entry expires or the next entry for the same pattern is listed; a ``remove`` entry only
    closes the previous interval. Ties on ``listed_at`` are broken by action (``block``, then ``allow``, then
    ``remove``) and then by latest expiry. Entries without a host, a ``listed_at`` or a known action are ignored. Each
    interval also includes the number of host ``labels`` and path ``segments`` in its pattern.
    """
    priority = array_position(lit(["remove", "allow", "block"]), col("action")).alias(
        "strictness"
    )
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    terms = struct(
        priority,
        expiry.isNull().alias("lasting"),
        expiry.alias("expires_at"),
        "action",
        "category",
    )
    parsed = entries.filter(col("listed_at").isNotNull()).select(
        "listed_at", terms.alias("terms"), *_split_url("pattern")
    )
    size_cols = size("host").alias("labels"), size("path").alias("segments")
    deduplicated = (
        parsed.filter("size(host) > 0 AND terms.strictness > 0")
        .groupBy(
            *size_cols,
            _build_pattern(col("host"), col("path")),
            col("listed_at").alias("valid_from")
        )
        .agg(F.max("terms").alias("terms"))
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    return (
        deduplicated.withColumn("valid_to", least(next_valid_from, "terms.expires_at"))
        .filter(
            "terms.action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
        )
        .select(
            "labels",
            "segments",
            "pattern",
            "terms.action",
            "terms.category",
            "valid_from",
            "valid_to",
        )
    )


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into ``host`` labels and ``path`` segments. An IP address is treated as a single label."""
    host = lower(regexp_extract(url_col, _URL_PATTERN, 1))
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        array_remove(split(host, r"\."), "")
    )
    return labels.alias("host"), array_remove(split(path, r"[/\\]"), "").alias("path")


def _build_pattern(host: Column, path: Column) -> Column:
    return concat_ws("/", array_join(host, "."), path).alias("pattern")


def _build_probes(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into its candidate patterns, bounded by the host and path lengths in the blocklist."""
    bounds = intervals.agg(F.min("labels"), F.max("labels"), F.max("segments")).first()
    min_labels, max_labels, max_segments = (lit(bound or 0) for bound in bounds)
    host, path = _split_url("capture.url")
    suffix = F.slice("host", size("host") - col("labels") + 1, col("labels"))
    return (
        with_computed(
            captures.filter("capture.fetched_at IS NOT NULL"), host=host, path=path
        )
        .filter(size("host") >= min_labels)
        .withColumn(
            "labels", explode(sequence(min_labels, least(max_labels, size("host"))))
        )
        .withColumn(
            "segments", explode(sequence(lit(0), least(max_segments, size("path"))))
        )
        .select("capture", _build_pattern(suffix, F.slice("path", 1, col("segments"))))
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame, scratch: Scratch) -> DataFrame:
    """Join each ``capture`` to every ``entry`` that was active for one of its patterns at fetch time.

    Probes and intervals are unioned and sorted by time, and each probe takes the latest preceding interval, so a long
    history does not cause join fan-out. To handle skew, the probes of a hot pattern are salted (the ``lane`` column)
    and its intervals are replicated to each salt bucket. A pattern is hot only if it has more probes than the target
    bucket size, so the total bucket count bounds the size of the broadcast table.
    """
    total_buckets = _LANES_PER_PARTITION * get_shuffle_partitions(probes.sparkSession)
    probes = scratch.keep(probes.join(intervals, "pattern", "semi"))
    bucket_size = probes.count() // total_buckets + 1
    hot_keys = (
        probes.groupBy("pattern")
        .agg(ceil(count("*") / bucket_size).alias("lanes"))
        .filter("lanes > 1")
    )
    n_salts = coalesce("lanes", lit(1))
    salt = pmod(xxhash64("capture"), n_salts).alias("lane")
    event_time = col("capture.fetched_at").alias("at")
    salted_probes = probes.join(broadcast(hot_keys), "pattern", "left").select(
        "pattern", salt, event_time, "capture"
    )
    salted_intervals = intervals.join(broadcast(hot_keys), "pattern", "left").select(
        "pattern",
        explode(sequence(lit(0), n_salts - 1)).alias("lane"),
        col("valid_from").alias("at"),
        struct(*intervals.columns).alias("entry"),
    )
    window_spec = Window.partitionBy("pattern", "lane").orderBy("at", isnull("entry"))
    latest_entry = last("entry", ignorenulls=True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_probes.unionByName(salted_intervals, allowMissingColumns=True)
        .select("capture", "at", latest_entry.alias("entry"))
        .filter(
            "capture IS NOT NULL AND entry IS NOT NULL AND (entry.valid_to IS NULL OR at < entry.valid_to)"
        )
    )
