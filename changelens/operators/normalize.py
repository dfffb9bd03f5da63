"""Raw feed payloads to canonical events.

Each payload is parsed once into a VARIANT. Key presence is read from the
variant, which tells a key holding JSON null (present) from a missing key
(absent), and fields are read with the fixed payload schema below. A
payload whose ``$schema`` mentions ``create`` is a page creation and is
normalized to type ``new``; anything else is a change and becomes an
``edit`` that is never a revert, whatever kind of change it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.functions.language import with_first_match_language
from changelens.functions.once import with_computed
from changelens.functions.text import url_host, user_type_of
from changelens.sources.keyed_log import with_json_object

# The payload fields read, with their JSON path and SQL type.
PAYLOAD_FIELDS = (
    ("schema_uri", '$["$schema"]', "string"),
    ("meta_uri", "$.meta.uri", "string"),
    ("meta_dt", "$.meta.dt", "string"),
    ("rev_id", "$.rev_id", "bigint"),
    ("page_title", "$.page_title", "string"),
    ("page_namespace", "$.page_namespace", "int"),
    ("rev_is_revert", "$.rev_is_revert", "boolean"),
    ("performer_user_text", "$.performer.user_text", "string"),
    ("performer_user_is_bot", "$.performer.user_is_bot", "boolean"),
    ("id", "$.id", "bigint"),
    ("title", "$.title", "string"),
    ("user", "$.user", "string"),
    ("bot", "$.bot", "boolean"),
    ("namespace", "$.namespace", "int"),
    ("type", "$.type", "string"),
)

# Keys a payload must have (JSON null allowed) to be normalized, by route.
REQUIRED_KEYS = {
    "create": ("$.rev_id", "$.meta.dt", "$.page_title", "$.performer.user_text", "$.performer.user_is_bot"),
    "change": ("$.id", "$.meta.dt", "$.title", "$.user", "$.bot"),
}

REASON_MALFORMED = "malformed"
REASON_MISSING_KEY = "missing_key"

CANONICAL_OUTPUT = (
    "record_key",
    "event_id",
    "event_type",
    "title",
    "username",
    "user_type",
    "language",
    "is_revert",
    "timestamp",
)


def _variant_at(path: str) -> Column:
    return F.try_variant_get(F.col("_v"), path, "variant")


def has_key(path: str) -> Column:
    """The key exists, even if it holds JSON null."""
    return _variant_at(path).isNotNull()


def is_text(path: str) -> Column:
    return F.coalesce(F.schema_of_variant(_variant_at(path)) == F.lit("STRING"), F.lit(False))


def parse_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_v`` (the parsed payload, null when it is not a JSON object), ``route``, ``reason`` and ``valid``.

    The payload is parsed once per row, and route and reason are computed
    once from the parsed value, however many filters use them later.
    """
    parsed = with_json_object(payloads, payload_col, "_v")
    schema_text = is_text('$["$schema"]')
    route = F.when(
        F.col("_v").isNotNull() & schema_text,
        F.when(F.contains(F.try_variant_get(F.col("_v"), '$["$schema"]', "string"), F.lit("create")), F.lit("create"))
        .otherwise(F.lit("change")),
    )

    def all_present(keys) -> Column:
        result = F.lit(True)
        for key in keys:
            result = result & has_key(key)
        return result

    complete = F.when(route == "create", all_present(REQUIRED_KEYS["create"])).otherwise(
        all_present(REQUIRED_KEYS["change"])
    )
    reason = (
        F.when(F.col("_v").isNull(), F.lit(REASON_MALFORMED))
        .when(~schema_text | ~is_text("$.meta.uri"), F.lit(REASON_MISSING_KEY))
        .when(~complete, F.lit(REASON_MISSING_KEY))
    )
    checked = with_computed(parsed, {"route": route, "reason": reason})
    return checked.withColumn("valid", F.col("reason").isNull())


# Fields read only when the JSON value is an integer literal: text such as
# "3" or a fraction such as 3.5 gives null instead of being converted.
STRICT_INTEGER_FIELDS = ("page_namespace", "namespace")
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Only JSON true marks a bot, not the text "true" or the number 1.
STRICT_BOOLEAN_FIELDS = ("performer_user_is_bot", "bot")


def _field(name: str, path: str, sql_type: str) -> Column:
    value = F.try_variant_get(F.col("_v"), path, sql_type)
    if name in STRICT_INTEGER_FIELDS:
        value = F.when(F.schema_of_variant(_variant_at(path)).isin(*INTEGER_VARIANT_TYPES), value)
    if name in STRICT_BOOLEAN_FIELDS:
        value = F.when(F.schema_of_variant(_variant_at(path)) == "BOOLEAN", value)
    return value.alias(name)


def payload_fields(parsed: DataFrame) -> DataFrame:
    """Read the fixed payload schema from the parsed variant; drops ``_v``."""
    fields = [_field(name, path, sql_type) for name, path, sql_type in PAYLOAD_FIELDS]
    has_revert = has_key("$.rev_is_revert").alias("has_rev_is_revert")
    return parsed.select(*[c for c in parsed.columns if c != "_v"], *fields, has_revert)


def normalize_fields(fields: DataFrame, languages: DataFrame) -> DataFrame:
    """Canonical event columns from payload fields, by route, with language from the URI host."""
    is_create = F.col("route") == "create"
    event_type = F.when(is_create, F.lit("new")).otherwise(F.lit("edit"))
    revert = F.when(is_create, F.when(F.col("has_rev_is_revert"), F.col("rev_is_revert")).otherwise(F.lit(False))).otherwise(
        F.lit(False)
    )
    bot_flag = F.when(is_create, F.col("performer_user_is_bot")).otherwise(F.col("bot"))
    staged = fields.select(
        *[c for c in fields.columns if c not in {f[0] for f in PAYLOAD_FIELDS} and c != "has_rev_is_revert"],
        event_type.alias("record_key"),
        F.when(is_create, F.col("rev_id")).otherwise(F.col("id")).alias("event_id"),
        event_type.alias("event_type"),
        F.when(is_create, F.col("page_title")).otherwise(F.col("title")).alias("title"),
        F.when(is_create, F.col("performer_user_text")).otherwise(F.col("user")).alias("username"),
        user_type_of(F.coalesce(bot_flag == F.lit(True), F.lit(False))).alias("user_type"),
        url_host(F.col("meta_uri")).alias("host"),
        revert.alias("is_revert"),
        F.col("meta_dt").alias("timestamp"),
    )
    return with_first_match_language(staged, languages, "host", "language")


def normalize_payloads(payloads: DataFrame, languages: DataFrame) -> DataFrame:
    """Valid payloads to canonical events (with ``route`` and ``host`` kept)."""
    parsed = parse_payloads(payloads).where(F.col("valid"))
    return normalize_fields(payload_fields(parsed), languages)


def filter_change_kinds(fields: DataFrame, kinds=("edit", "create")) -> DataFrame:
    """Changes whose kind is on the allow-list, matched exactly; a missing kind is dropped."""
    return fields.where((F.col("route") == "change") & F.col("type").isin(*kinds))


def label_namespaces(fields: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add the namespace number for the payload's route and its label (null if unlisted).

    A left join on the number against the label table, which is a small
    dimension; the join never adds or removes rows because numbers are unique.
    """
    number = F.when(F.col("route") == "create", F.col("page_namespace")).otherwise(F.col("namespace"))
    staged = fields.withColumn("_ns", number)
    labels = namespaces.select(F.col("namespace").alias("_ns"), F.col("label"))
    return staged.join(labels, "_ns", "left").withColumnRenamed("_ns", "namespace_number")
