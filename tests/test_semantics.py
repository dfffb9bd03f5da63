"""Edge cases of the statistics semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changelens import schema
from changelens.functions.language import with_first_match_language, with_subdomain_language
from changelens.operators import filters, views
from changelens.operators.fallback import event_time_fallback
from changelens.operators.normalize import parse_payloads
from changelens.plans import reports
from changelens.sinks.keyed_log import encode_events
from changelens.sources.keyed_log import decode_values
from changelens.sources.sse import sse_payloads

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 4, 1, tzinfo=UTC)


def event(seq, **kw):
    row = dict(
        arrival_seq=seq,
        log_partition=kw.pop("log_partition", 0),
        log_offset=kw.pop("log_offset", seq),
        ingest_ts=kw.pop("ingest_ts", AS_OF),
        record_key="edit",
        event_id=seq,
        event_type="edit",
        title=f"page{seq}",
        username=f"user{seq}",
        user_type="user",
        language="English",
        is_revert=False,
        ts=AS_OF - dt.timedelta(minutes=1),
    )
    row.update(kw)
    return row


def events_df(spark, rows):
    return spark.createDataFrame(rows, schema.WIKI_EVENTS)


def test_recency_bound_is_inclusive_and_open_ended(spark):
    week = dt.timedelta(seconds=604800)
    rows = [
        event(1, ts=AS_OF - week),
        event(2, ts=AS_OF - week - dt.timedelta(microseconds=1)),
        event(3, ts=AS_OF + dt.timedelta(days=3)),
        event(4, ts=None),
    ]
    kept = filters.filter_recency(events_df(spark, rows), AS_OF, "week")
    assert sorted(r["arrival_seq"] for r in kept.collect()) == [1, 3]


def test_admission_counts_events_fresh_on_arrival(spark):
    old = AS_OF - dt.timedelta(days=40)
    rows = [event(1, ts=old, ingest_ts=old + dt.timedelta(minutes=5))]
    df = events_df(spark, rows)
    at_clock = views.count_views(df, ["hour"], ["edits"], AS_OF).collect()
    admitted = views.count_views(df, ["hour"], ["edits"], F.col("ingest_ts")).collect()
    assert at_clock == []
    assert [(r["scope"], r["event_count"]) for r in admitted] == [("hour", 1)]


def test_ties_keep_the_first_five_names(spark):
    rows = [event(i, username=name) for i, name in enumerate(["f", "e", "d", "c", "b", "a"])]
    top = views.compute_views(events_df(spark, rows), ["lang"], ["top_users"]).orderBy("rank").collect()
    assert [r["name"] for r in top] == ["a", "b", "c", "d", "e"]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_latest_arrival_sets_the_bot_flag(spark):
    rows = [
        event(1, username="Switcher", user_type="bot"),
        event(2, username="Switcher", user_type="user"),
    ]
    top = views.compute_views(events_df(spark, rows), ["lang", "user-type"], ["top_users"]).collect()
    by_scope = {(r["scope"], r["group_key"]): (r["counter"], r["is_bot"]) for r in top}
    assert by_scope[("lang", "English")] == (2, False)
    assert by_scope[("user-type", "bot")] == (1, True)
    assert by_scope[("user-type", "user")] == (1, False)


def test_tallies_carry_only_what_their_views_use(spark):
    rows = [event(1, username=None), event(2), event(2, title=None), event(None, user_type="bot")]
    tallies = views.tally_views(events_df(spark, rows), ["lang", "time"], as_of=AS_OF).collect()
    assert {t.metric for t in tallies if t.last_order is not None or t.is_bot is not None} == {"top_users"}
    assert {t.family for t in tallies if t.n_hour or t.n_year or t.is_bot_week is not None} == {"time"}
    assert all(t.n_hour == t.n_year == t.n for t in tallies if t.family == "time")


def test_null_keys_leave_only_their_own_view(spark):
    rows = [event(1, language=None), event(2)]
    counts = views.count_views(events_df(spark, rows), ["lang", "user-type"], ["edits"]).collect()
    assert {(r["scope"], r["group_key"], r["event_count"]) for r in counts} == {
        ("lang", "English", 1),
        ("user-type", "user", 2),
    }


def test_repeated_events_count_twice_and_odd_types_only_reach_leaderboards(spark):
    rows = [event(1), event(2, event_id=1), event(3, event_type="Edit"), event(4, event_type="create")]
    df = events_df(spark, rows)
    (count,) = views.count_views(df, ["lang"], ["edits", "news"]).collect()
    assert (count["metric"], count["event_count"]) == ("edits", 2)
    pages = views.compute_views(df, ["lang"], ["top_pages"]).count()
    assert pages == 4


@pytest.mark.parametrize("block_size", [1, 2, 3, 1 << 20])
def test_stream_time_fallback_matches_a_plain_window(spark, block_size):
    times = [5, None, 3, None, None, 9, None, 1, None]
    rows = []
    for i, minutes in enumerate(times):
        ts = None if minutes is None else AS_OF - dt.timedelta(minutes=minutes * 10)
        rows.append(event(i, log_partition=i % 2, log_offset=i // 2, ts=ts))
    rows.append(event(99, log_partition=1, log_offset=50, ts=None))
    df = events_df(spark, rows)
    got = {r["arrival_seq"]: r["event_time"] for r in event_time_fallback(df, block_size=block_size).collect()}
    window = Window.partitionBy("log_partition").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    want = {
        r["arrival_seq"]: r["e"]
        for r in df.select("arrival_seq", F.coalesce("ts", F.max("ts").over(window)).alias("e")).collect()
    }
    assert got == want


def test_sse_frames_follow_the_event_stream_rules(spark):
    # Made-up frames for the test, one per rule.
    frames = [
        (1, AS_OF, ': keepalive'),
        (2, AS_OF, 'event: message\ndata: {"a": 1}'),
        (3, AS_OF, 'data:{"b"\ndata:  2}'),
        (4, AS_OF, 'event: error\ndata: {"c": 3}'),
        (5, AS_OF, 'event: message\ndata: '),
        (6, AS_OF, 'event: error\nevent: message\ndata: x|y'),
        (7, AS_OF, 'id: 7\ndata'),
    ]
    df = spark.createDataFrame(frames, schema.FRAMES)
    got = {r["frame_id"]: r["payload"] for r in sse_payloads(df, "change").collect()}
    assert got == {2: '{"a": 1}', 3: '{"b"\n 2}', 6: "x|y"}


def test_payload_validation_separates_missing_from_null(spark):
    # Made-up payloads for the test: complete, missing id, null id, truncated,
    # not an object, no $schema, null meta.
    base = '"$schema": "/wiki/recentchange/1.0.0", "meta": {"uri": "https://en.x.example/wiki/A", "dt": "2026-03-01T00:00:00Z"}'
    payloads = [
        ("change", 1, '{' + base + ', "id": 1, "title": "A", "user": "u", "bot": false}'),
        ("change", 2, '{' + base + ', "title": "A", "user": "u", "bot": false}'),
        ("change", 3, '{' + base + ', "id": null, "title": "A", "user": "u", "bot": false}'),
        ("change", 4, '{' + base + ', "id": 1, "title": "A"'),
        ("change", 5, '[1, 2]'),
        ("change", 6, '{"meta": {"uri": "https://en.x.example/"}, "id": 1, "title": "A", "user": "u", "bot": false}'),
        ("change", 7, '{"$schema": "/wiki/page/create/1.0", "meta": null, "rev_id": 1, "page_title": "A", '
                      '"performer": {"user_text": "u", "user_is_bot": false}}'),
    ]
    df = spark.createDataFrame(payloads, "feed string, frame_id long, payload string")
    got = {r["frame_id"]: (r["valid"], r["reason"], r["route"]) for r in parse_payloads(df).collect()}
    assert got == {
        1: (True, None, "change"),
        2: (False, "missing_key", "change"),
        3: (True, None, "change"),
        4: (False, "malformed", None),
        5: (False, "malformed", None),
        6: (False, "missing_key", None),
        7: (False, "missing_key", "create"),
    }


def test_keyed_records_round_trip_awkward_text(spark):
    # Made-up titles with pipes, quotes and non-Latin text.
    rows = [
        event(1, title='Pipe | "quoted" \\ back', ts=dt.datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=UTC)),
        event(2, title="Заглавная страница 🚀", event_type=None, user_type=None, ts=None),
    ]
    df = events_df(spark, rows)
    records = encode_events(df, keep=("arrival_seq",), from_instant="ts")
    decoded = decode_values(records.withColumnRenamed("key", "record_key")).collect()
    original = {r["arrival_seq"]: r for r in df.collect()}
    for r in decoded:
        o = original[r["arrival_seq"]]
        assert r["_reason"] is None
        for f in ("event_id", "event_type", "title", "username", "user_type", "language", "is_revert", "ts"):
            assert r[f] == o[f], f
        assert r["record_key"] == o["event_type"]


def test_empty_views_give_no_rows_and_empty_bodies(spark):
    df = events_df(spark, [event(1, event_type="log", is_revert=None)])
    assert reports.count_report(df, "new", "lang").count() == 0
    assert reports.revert_report(df, "lang").count() == 0
    rows = views.compute_views(df, ["lang"], as_of=AS_OF)
    bodies = {r["route"]: r["body"] for r in reports.route_bodies(rows).collect()}
    assert bodies["count/new/lang"] == "{}"
    assert bodies["count-revert/lang"] == '"No Revert actions recorded"'
    assert bodies["mostActiveUsers/lang"] != "{}"


def test_language_rules(spark):
    # Codes and names made up for the test: one code is empty, one stands twice,
    # and one is the beginning of other host names.
    dictionary = spark.createDataFrame(
        [(1, "qa", "Qarin"), (2, "zor", "Zorish"), (3, "lo", "Loan"), (4, "", "Plain"), (5, "vix", "Vixen"), (6, "zor", "Second Zorish")],
        schema.LANGUAGES,
    )
    expected = {  # host: first code found beside a dot, code of the first label
        "qa.site.example": ("Qarin", "Qarin"),
        "zor.site.example": ("Zorish", "Zorish"),
        "vix.site.example": ("Plain", "Vixen"),
        "aqua.lotus.example": ("Loan", "English"),
        "QA.site.example:443": ("Plain", "Qarin"),
        "localhost": ("English", "English"),
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    first = {r["host"]: r["language"] for r in with_first_match_language(hosts, dictionary).collect()}
    label = {r["host"]: r["language"] for r in with_subdomain_language(hosts, dictionary).collect()}
    assert {h: (first[h], label[h]) for h in expected} == expected


def test_first_match_join_path_equals_inline_path(spark):
    from changelens.functions.language import first_match_by_join

    dictionary = spark.createDataFrame(
        [(1, "ar", "Arabic"), (2, "en", "English"), (3, "ia", "Interlingua"), (4, "", "Empty"), (5, "ru", "Russian")],
        schema.LANGUAGES,
    )
    hosts = spark.createDataFrame(
        [(h,) for h in ["war.x.org", "en.wikipedia.org", "ru.y.org", "localhost", "", "a.b", ".ru", "ru."]], "host string"
    )
    inline = {r["host"]: r["language"] for r in with_first_match_language(hosts, dictionary).collect()}
    joined = {r["host"]: r["language"] for r in first_match_by_join(hosts, dictionary).collect()}
    assert inline == joined


def test_overtaking_name_enters_with_its_full_count(spark, scratch):
    from changelens.streaming import sources as SS, views as SV

    folder = f"{scratch}/in"
    os.makedirs(folder)
    batches = [
        [event(i, username=n) for i, n in enumerate(["a", "a", "b", "b", "c", "c", "d", "d", "e", "e", "late"])],
        [event(100 + i, username="late") for i in range(3)],
    ]
    for i, rows in enumerate(batches):
        events_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/tmp{i}")
        (name,) = [f for f in os.listdir(f"{scratch}/tmp{i}") if f.endswith(".parquet")]
        os.link(f"{scratch}/tmp{i}/{name}", f"{folder}/wiki_events-{i}.parquet")
    stream = SS.table_stream(spark, folder, "wiki_events", max_files_per_trigger=1, pattern="wiki_events-*.parquet")
    SV.run_to_end(SV.start_view_stream(stream, ["lang"], f"{scratch}/views", f"{scratch}/ck", ["top_users"]))
    top = SV.latest_views(spark, f"{scratch}/views").orderBy("rank").collect()
    assert [(r["name"], r["counter"]) for r in top] == [("late", 4), ("a", 2), ("b", 2), ("c", 2), ("d", 2)]


def test_parse_event_time_accepts_only_iso_instants(spark):
    from changelens.functions.time import epoch_millis, parse_event_time

    texts = ["2026-03-01T00:52:06Z", "2026-03-01t00:52z", "2026-03-01T00:52:06.123456789+02:00", "2026-03-01",
             "2026-03-01 00:52:06Z", "2026-02-30T00:00:00Z", "2026-03-01T24:00:00Z", "yesterday", None,
             "1969-12-31T23:59:59.9995Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["ts"], r["ms"]) for r in df.select(parse_event_time(F.col("t")).alias("ts")).select(
        "ts", epoch_millis(F.col("ts")).alias("ms")).collect()]
    ms = [g[1] for g in got]
    assert ms[0] == 1772326326000 and ms[1] == 1772326320000 and ms[2] == 1772319126123
    assert ms[3:9] == [None] * 6
    assert ms[9] == -1


def test_namespace_numbers_must_be_integers(spark):
    from changelens.operators.normalize import label_namespaces, payload_fields

    # Made-up payloads for the test, differing only in their namespace value.
    base = '"$schema": "/wiki/recentchange/1.0.0", "meta": {"uri": "https://en.x.example/", "dt": "d"}, "id": 1, "title": "A", "user": "u", "bot": false'
    payloads = [("change", i, "{" + base + f', "namespace": {v}' + "}") for i, v in enumerate(["0", "3.5", '"3"', "null", "99", "-1"])]
    payloads.append(("change", 6, "{" + base + "}"))
    df = spark.createDataFrame(payloads, "feed string, frame_id long, payload string")
    labels = spark.createDataFrame([(0, "Article"), (3, "User talk"), (-1, "Special")], schema.NAMESPACES)
    got = {r["frame_id"]: (r["namespace_number"], r["label"])
           for r in label_namespaces(payload_fields(parse_payloads(df)), labels).collect()}
    assert got == {0: (0, "Article"), 1: (None, None), 2: (None, None), 3: (None, None), 4: (99, None),
                   5: (-1, "Special"), 6: (None, None)}


def test_a_hot_user_holding_a_third_of_all_rows(spark):
    # Made-up rows: one bot account writes a third of all events, across every
    # language and page, and its author kind flips on its last event.
    langs = ["English", "German", "French"]
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        rows.append(event(
            i,
            username="HotBot" if hot else f"user{i % 97}",
            user_type="bot" if hot and i < 2997 else "user",
            language=langs[i % 3] if not hot else langs[(i // 3) % 3],
            title=f"page{i % 41}",
            event_type="edit" if i % 5 else "new",
        ))
    df = events_df(spark, rows).repartition(7)
    got = views.compute_views(df, ["lang", "user-type"], ["top_users", "edits"]).collect()
    top = sorted((r["scope"], r["group_key"], r["rank"], r["name"], r["counter"], r["is_bot"])
                 for r in got if r["metric"] == "top_users")
    edits = {(r["scope"], r["group_key"]): r["counter"] for r in got if r["metric"] == "edits"}

    expected_top, expected_edits = [], {}
    for scope, key_of in (("lang", lambda r: r["language"]), ("user-type", lambda r: r["user_type"])):
        groups = {}
        for r in rows:
            groups.setdefault(key_of(r), {}).setdefault(r["username"], []).append(r)
            if r["event_type"] == "edit":
                expected_edits[(scope, key_of(r))] = expected_edits.get((scope, key_of(r)), 0) + 1
        for key, names in groups.items():
            ranked = sorted(names.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:5]
            for rank, (name, evs) in enumerate(ranked, 1):
                latest = max(evs, key=lambda r: r["arrival_seq"])
                expected_top.append((scope, key, rank, name, len(evs), latest["user_type"] == "bot"))
    assert top == sorted(expected_top)
    assert edits == expected_edits


def test_large_dictionaries_label_streams_and_batches_alike(spark, scratch):
    from changelens.functions.language import INLINE_DICTIONARY_LIMIT, dictionary_map, first_match_by_map

    # A made-up dictionary longer than the inline limit, with an empty code,
    # a repeated code and a code hidden in common host names.
    entries = [(i + 1, f"c{i:03d}", f"Lang{i}") for i in range(INLINE_DICTIONARY_LIMIT)]
    entries += [(900, "ia", "Interlingua"), (901, "", "Empty"), (902, "c001", "Repeat"), (903, "en", "English")]
    dictionary = spark.createDataFrame(entries, schema.LANGUAGES)
    hosts = ["c001.wiki.example", "x.c002", ".c003", "en.wikipedia.org", "localhost", "", "ja.wikipedia.org", "c299."]
    batch = spark.createDataFrame([(h,) for h in hosts], "host string")
    by_join = {r["host"]: r["language"] for r in with_first_match_language(batch, dictionary).collect()}
    mapping = dictionary_map(dictionary)
    by_map = {r["host"]: r["l"] for r in batch.select("host", first_match_by_map(F.col("host"), mapping).alias("l")).collect()}
    assert by_join == by_map
    assert by_join["c001.wiki.example"] == "Lang1" and by_join["ja.wikipedia.org"] == "Interlingua"
    assert by_join["localhost"] == "English" and by_join["en.wikipedia.org"] == "Interlingua"

    folder = f"{scratch}/hosts"
    batch.write.parquet(folder)
    stream = spark.readStream.schema("host string").parquet(folder)
    query = (with_first_match_language(stream, dictionary).writeStream.format("memory").queryName("labelled_hosts")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = {r["host"]: r["language"] for r in spark.table("labelled_hosts").collect()}
    assert streamed == by_join
