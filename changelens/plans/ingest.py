"""Ingest: captured raw feeds to canonical keyed events.

The pipeline reads both frame tables, keeps message payloads, parses each
payload once, validates and routes it, normalizes valid payloads into
canonical events and publishes them as keyed records, while rejected
payloads go to a quarantine table with their reason. All of it is one scan
stage with no shuffle; the only side input is the language dictionary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.language import with_first_match_language, with_subdomain_language
from changelens.functions.text import url_host as url_host_expression
from changelens.operators import normalize as N
from changelens.session import run_dir
from changelens.sinks import snapshots
from changelens.sinks.keyed_log import encode_events, write_keyed_records
from changelens.sources.sse import read_capture_text, read_feed_payloads, sse_payloads
from changelens.sources.tables import read_table

EVENT_COLUMNS = ("feed", "frame_id") + N.CANONICAL_OUTPUT


def _languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "languages")


def _valid_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = N.parse_payloads(read_feed_payloads(spark, tables_dir)).where(F.col("valid"))
    return N.payload_fields(parsed)


def source_sse_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message payload text of every kept frame of both feeds."""
    return read_feed_payloads(spark, tables_dir)


def route_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload tagged 'create' or 'change' by its $schema (null when it cannot be read)."""
    return N.parse_payloads(read_feed_payloads(spark, tables_dir)).select("feed", "frame_id", "route")


def _status():
    return F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """(feed, frame_id, status, reason, payload) where payload is kept for rejects only."""
    parsed = N.parse_payloads(payloads)
    return parsed.select(
        "feed", "frame_id", _status().alias("status"), "reason", F.when(~F.col("valid"), F.col("payload")).alias("payload")
    )


def reject_invalid_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid or rejected, with a reason, for every payload; rejects are kept for inspection.

    The classification is written once, partitioned by status, so the
    quarantine is the ``status=rejected`` folder with each reject's text.
    """
    out = out_dir or run_dir(spark, "reject_invalid_records")
    stored = snapshots.write_and_read(classify_payloads(read_feed_payloads(spark, tables_dir)), f"{out}/classified", ("status",))
    return stored.select("feed", "frame_id", (F.col("status") == "valid").alias("valid"), "reason")


def url_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network location, port included, of each valid payload's meta.uri."""
    fields = _valid_fields(spark, tables_dir)
    return fields.select("feed", "frame_id", F.col("meta_uri").alias("uri"), url_host_expression(F.col("meta_uri")).alias("host"))


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.normalize_fields(_valid_fields(spark, tables_dir), _languages(spark, tables_dir))


def normalize_page_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid page-creation payloads as canonical events of type new."""
    return _normalized(spark, tables_dir).where(F.col("route") == "create").select(*EVENT_COLUMNS)


def normalize_recent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid change payloads as canonical edits, never reverts."""
    return _normalized(spark, tables_dir).where(F.col("route") == "change").select(*EVENT_COLUMNS)


def _distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_fields(spark, tables_dir).select(url_host_expression(F.col("meta_uri")).alias("host")).distinct()


def language_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload host with its first-match language label."""
    return with_first_match_language(_distinct_hosts(spark, tables_dir), _languages(spark, tables_dir))


def language_by_subdomain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload host with its by-subdomain language label."""
    return with_subdomain_language(_distinct_hosts(spark, tables_dir), _languages(spark, tables_dir))


def language_mislabel_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose two language labels differ, with the number of events from each.

    Events are counted per host first (one small aggregate), and both labels
    are computed on those host rows only.
    """
    languages = _languages(spark, tables_dir)
    per_host = (
        _valid_fields(spark, tables_dir)
        .groupBy(url_host_expression(F.col("meta_uri")).alias("host"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    labelled = with_first_match_language(per_host, languages, "host", "first_match")
    labelled = with_subdomain_language(labelled, languages, "host", "by_subdomain")
    return labelled.where(F.col("first_match") != F.col("by_subdomain")).select(
        "host", "first_match", "by_subdomain", "event_count"
    )


def namespace_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid payload's namespace number with its label (null when unlisted)."""
    fields = _valid_fields(spark, tables_dir)
    labelled = N.label_namespaces(fields, read_table(spark, tables_dir, "namespaces"))
    return labelled.select("feed", "frame_id", F.col("namespace_number").alias("namespace"), "label")


def filter_change_kinds(spark: SparkSession, tables_dir: str, kinds=("edit", "create")) -> DataFrame:
    """Valid changes whose kind is on the allow-list (the producer's list by default)."""
    return N.filter_change_kinds(_valid_fields(spark, tables_dir), kinds).select(
        "feed", "frame_id", F.col("type").alias("kind")
    )


def ingest(payloads: DataFrame, languages: DataFrame, out_dir: str) -> DataFrame:
    """Normalize payloads, publish valid ones as keyed records and quarantine the rest.

    Writes ``classified`` (every payload, partitioned by status, with the
    canonical fields for valid ones and the text and reason for rejects),
    then ``log`` (keyed records of the valid events) and ``rejects``, and
    returns the valid events read back from storage, so nothing downstream
    re-parses the payloads.
    """
    spark = payloads.sparkSession
    parsed = N.parse_payloads(payloads)
    fields = N.payload_fields(parsed)
    normalized = N.normalize_fields(fields, languages)
    canonical = [F.when(F.col("valid"), F.col(c)).alias(c) for c in N.CANONICAL_OUTPUT]
    classified = normalized.select(
        "feed", "frame_id", _status().alias("status"), "reason", *canonical,
        F.when(~F.col("valid"), F.col("payload")).alias("payload"),
    )
    stored = snapshots.write_and_read(classified, f"{out_dir}/classified", ("status",))
    events = stored.where(F.col("status") == "valid").select(*EVENT_COLUMNS)
    write_keyed_records(encode_events(events, keep=("feed", "frame_id")), snapshots.unused_path(spark, f"{out_dir}/log"))
    stored.where(F.col("status") == "rejected").select("feed", "frame_id", "reason", "payload").write.parquet(
        snapshots.unused_path(spark, f"{out_dir}/rejects")
    )
    return events


def ingest_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both captured feeds to canonical events published on a keyed log."""
    out = out_dir or run_dir(spark, "ingest_feeds")
    return ingest(read_feed_payloads(spark, tables_dir), _languages(spark, tables_dir), out)


def ingest_capture_files(spark: SparkSession, captures: dict[str, str], languages: DataFrame, out_dir: str) -> DataFrame:
    """Canonical events of feeds that were captured to text files, published and quarantined as ``ingest`` does.

    ``captures`` gives the path of each feed's files, ``create`` and ``change``.
    The files hold no frame ids, so the events have none.
    """
    payloads = [sse_payloads(read_capture_text(spark, path), feed) for feed, path in captures.items()]
    return ingest(reduce(DataFrame.unionByName, payloads), languages, out_dir).drop("frame_id")


def event_quota(events: DataFrame, n: int = 1000) -> DataFrame:
    """The first n // 2 creation-feed events by frame id, then change-feed events up to n.

    Each step is an ordered limit, which keeps at most n rows per partition
    before merging, so the quota never gathers a whole feed anywhere.
    """
    creations = events.where(F.col("feed") == "create").orderBy("frame_id").limit(n // 2)
    changes = events.where(F.col("feed") == "change").orderBy("frame_id").limit(n)
    feed_rank = F.when(F.col("feed") == "create", F.lit(0)).otherwise(F.lit(1))
    return creations.unionByName(changes).orderBy(feed_rank, "frame_id").limit(n)


def produce_event_quota(spark: SparkSession, tables_dir: str, n: int = 1000, out_dir: str | None = None) -> DataFrame:
    """The producer's bounded run: a quota of events published to the keyed log in order.

    Payloads are normalized lazily and only the chosen rows (at most n) are
    written, first as a small table, then as keyed records in publish order:
    creations first, each feed in frame id order.
    """
    out = out_dir or run_dir(spark, "produce_event_quota")
    events = N.normalize_payloads(read_feed_payloads(spark, tables_dir), _languages(spark, tables_dir))
    feed_rank = F.when(F.col("feed") == "create", F.lit(0)).otherwise(F.lit(1))
    chosen = event_quota(events.select(*EVENT_COLUMNS), n).withColumn("publish_rank", feed_rank)
    stored = snapshots.write_and_read(chosen, f"{out}/chosen")
    records = encode_events(stored, keep=("publish_rank", "feed", "frame_id"))
    write_keyed_records(records, snapshots.unused_path(spark, f"{out}/log"), order_by=("publish_rank", "frame_id"))
    return stored.select(*EVENT_COLUMNS)


# --- the same answers in DuckDB SQL ---------------------------------------------

# Message payloads of both feeds, parsed from the frame text with list functions.
PAYLOADS_SQL = r"""
WITH frames AS (
  SELECT 'create' AS feed, frame_id, received_at, frame FROM create_frames
  UNION ALL SELECT 'change', frame_id, received_at, frame FROM change_frames),
fields AS (
  SELECT feed, frame_id, received_at,
         list_transform(string_split(frame, chr(10)), lambda l: {
           'f': CASE WHEN strpos(l, ':') > 0 THEN split_part(l, ':', 1) ELSE l END,
           'v': CASE WHEN strpos(l, ':') > 0 THEN regexp_replace(substr(l, strpos(l, ':') + 1), '^ ', '') ELSE '' END
         }) AS fs
  FROM frames),
typed AS (
  SELECT feed, frame_id, received_at,
         coalesce(list_extract(list_transform(list_filter(fs, lambda x: x.f = 'event'), lambda x: x.v), -1), 'message') AS event,
         CASE WHEN len(list_filter(fs, lambda x: x.f = 'data')) > 0
              THEN array_to_string(list_transform(list_filter(fs, lambda x: x.f = 'data'), lambda x: x.v), chr(10)) END AS payload
  FROM fields)
SELECT feed, frame_id, received_at, payload FROM typed WHERE event = 'message' AND length(payload) > 0
"""

SOURCE_SSE_CAPTURE_SQL = PAYLOADS_SQL

# Validation and routing of each payload.
CHECKED_SQL = f"""
WITH p AS ({PAYLOADS_SQL}),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM p),
o AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object FROM j),
r AS (
  SELECT *,
    CASE WHEN is_object AND coalesce(json_type(doc, '$."$schema"') = 'VARCHAR', false)
         THEN CASE WHEN contains(json_extract_string(doc, '$."$schema"'), 'create') THEN 'create' ELSE 'change' END
    END AS route
  FROM o)
SELECT feed, frame_id, received_at, doc AS payload, route,
  CASE WHEN NOT is_object THEN 'malformed'
       WHEN route IS NULL OR coalesce(json_type(doc, '$.meta.uri'), '') <> 'VARCHAR' THEN 'missing_key'
       WHEN route = 'create' AND NOT (json_exists(doc, '$.rev_id') AND json_exists(doc, '$.meta.dt')
            AND json_exists(doc, '$.page_title') AND json_exists(doc, '$.performer.user_text')
            AND json_exists(doc, '$.performer.user_is_bot')) THEN 'missing_key'
       WHEN route = 'change' AND NOT (json_exists(doc, '$.id') AND json_exists(doc, '$.meta.dt')
            AND json_exists(doc, '$.title') AND json_exists(doc, '$.user')
            AND json_exists(doc, '$.bot')) THEN 'missing_key'
  END AS reason
FROM r
"""

ROUTE_BY_SCHEMA_SQL = f"SELECT feed, frame_id, route FROM ({CHECKED_SQL})"

REJECT_INVALID_RECORDS_SQL = f"SELECT feed, frame_id, reason IS NULL AS valid, reason FROM ({CHECKED_SQL})"

URL_HOST_SQL = f"""
SELECT feed, frame_id, json_extract_string(payload, '$.meta.uri') AS uri,
       regexp_extract(json_extract_string(payload, '$.meta.uri'), '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS host
FROM ({CHECKED_SQL}) WHERE reason IS NULL
"""

HOSTS_SQL = f"SELECT DISTINCT host FROM ({URL_HOST_SQL})"

LANGUAGE_FIRST_MATCH_SQL = f"""
WITH h AS ({HOSTS_SQL})
SELECT h.host, coalesce(arg_min(l.language, l.priority), 'English') AS language
FROM h LEFT JOIN languages l ON contains(h.host, l.code || '.') OR contains(h.host, '.' || l.code)
GROUP BY h.host
"""

LANGUAGE_BY_SUBDOMAIN_SQL = f"""
WITH h AS ({HOSTS_SQL}),
d AS (SELECT lower(code) AS code, arg_min(language, priority) AS language FROM languages WHERE code <> '' GROUP BY lower(code))
SELECT h.host, coalesce(d.language, 'English') AS language
FROM h LEFT JOIN d ON d.code = lower(regexp_replace(split_part(h.host, '.', 1), ':[0-9]*$', ''))
"""

NORMALIZED_SQL = f"""
WITH c AS ({CHECKED_SQL}), v AS (SELECT * FROM c WHERE reason IS NULL),
fm AS ({LANGUAGE_FIRST_MATCH_SQL})
SELECT v.feed, v.frame_id, v.route,
  CASE WHEN route = 'create' THEN 'new' ELSE 'edit' END AS record_key,
  CAST(json_extract(payload, CASE WHEN route = 'create' THEN '$.rev_id' ELSE '$.id' END) AS BIGINT) AS event_id,
  CASE WHEN route = 'create' THEN 'new' ELSE 'edit' END AS event_type,
  json_extract_string(payload, CASE WHEN route = 'create' THEN '$.page_title' ELSE '$.title' END) AS title,
  json_extract_string(payload, CASE WHEN route = 'create' THEN '$.performer.user_text' ELSE '$.user' END) AS username,
  CASE WHEN coalesce(CAST(json_extract(payload, CASE WHEN route = 'create' THEN '$.performer.user_is_bot' ELSE '$.bot' END) AS BOOLEAN), false)
       THEN 'bot' ELSE 'user' END AS user_type,
  fm.language,
  CASE WHEN route = 'create' AND json_exists(payload, '$.rev_is_revert')
       THEN CAST(json_extract(payload, '$.rev_is_revert') AS BOOLEAN)
       WHEN route = 'create' THEN false ELSE false END AS is_revert,
  json_extract_string(payload, '$.meta.dt') AS timestamp
FROM v JOIN fm ON fm.host = regexp_extract(json_extract_string(payload, '$.meta.uri'), '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1)
"""

_EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)

NORMALIZE_PAGE_CREATE_SQL = f"SELECT {_EVENT_COLUMNS_SQL} FROM ({NORMALIZED_SQL}) WHERE route = 'create'"
NORMALIZE_RECENT_CHANGE_SQL = f"SELECT {_EVENT_COLUMNS_SQL} FROM ({NORMALIZED_SQL}) WHERE route = 'change'"
INGEST_FEEDS_SQL = f"SELECT {_EVENT_COLUMNS_SQL} FROM ({NORMALIZED_SQL})"

PRODUCE_EVENT_QUOTA_SQL = f"""
WITH e AS ({INGEST_FEEDS_SQL}),
c AS (SELECT * FROM e WHERE feed = 'create' ORDER BY frame_id LIMIT 500),
g AS (SELECT * FROM e WHERE feed = 'change' ORDER BY frame_id LIMIT (1000 - (SELECT count(*) FROM c)))
SELECT * FROM c UNION ALL SELECT * FROM g
"""

LANGUAGE_MISLABEL_AUDIT_SQL = f"""
WITH u AS ({URL_HOST_SQL}), fm AS ({LANGUAGE_FIRST_MATCH_SQL}), sd AS ({LANGUAGE_BY_SUBDOMAIN_SQL})
SELECT u.host, fm.language AS first_match, sd.language AS by_subdomain, count(*) AS event_count
FROM u JOIN fm USING (host) JOIN sd USING (host)
WHERE fm.language <> sd.language
GROUP BY u.host, fm.language, sd.language
"""

NAMESPACE_LABELS_SQL = f"""
WITH v AS (SELECT * FROM ({CHECKED_SQL}) WHERE reason IS NULL),
n AS (SELECT feed, frame_id,
             CASE WHEN json_type(payload, CASE WHEN route = 'create' THEN '$.page_namespace' ELSE '$.namespace' END) IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(payload, CASE WHEN route = 'create' THEN '$.page_namespace' ELSE '$.namespace' END) AS INTEGER)
             END AS namespace
      FROM v)
SELECT n.feed, n.frame_id, n.namespace, s.label FROM n LEFT JOIN namespaces s ON s.namespace = n.namespace
"""

FILTER_CHANGE_KINDS_SQL = f"""
SELECT feed, frame_id, json_extract_string(payload, '$.type') AS kind
FROM ({CHECKED_SQL})
WHERE reason IS NULL AND route = 'change' AND json_type(payload, '$.type') = 'VARCHAR'
  AND json_extract_string(payload, '$.type') IN ('edit', 'create')
"""
