"""Secrets in every version of every document, scanning each text once per rule version.

A text is a blob, addressed by the SHA-256 of its bytes. A ledger holds the
findings of every blob and rule version scanned so far, also of blobs without
any. A run scans only what the ledger lacks and joins the findings back to
all documents that hold the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changelens.llm import text
from changelens.llm.work import Workspace, if_small

# Raise this whenever a rule changes: blobs are then scanned anew.
RULES_VERSION = 2

# A private key reaches from its heading to its end line. Where that is missing,
# also because another heading comes first, it takes in the encryption headers
# and the base64 lines that follow, the last of which may be short. Line breaks
# may be written as \n or have become spaces.
_BREAK = r"(?:\s|\\[rn])++"
_KEY_LINES = rf"(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+=*+)++(?:{_BREAK}[A-Za-z0-9+/]++=*+(?=[\x20\t\r]*+(?:[\n\\\"']|\Z)))?)?"
_PRIVATE_KEY = rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----|{_KEY_LINES})"

# Each kind with its pattern, the group that holds the secret itself, the fewest
# characters of that group, and words of which a text must hold one for the
# pattern to be tried. Matches that are too short are dropped and the search
# goes on behind them.
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12, ("passw", "secret", "token", "api")),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    # Shorter runs of hex digits would be dropped, so the pattern asks for 16 at once.
    "hex": (r"[0-9a-f]{16,}", 0, 16, ("",)),
    # Kinds beyond the three counted ones.
    "private_key": (_PRIVATE_KEY, 0, 1, ("private key",)),
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1, ("eyj",)),
    "hosting": (r"gh[pousr]_[A-Za-z0-9]{30,}", 0, 1, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
}
COUNTED = ("assign", "access", "hex")

LEDGER_SCHEMA = "blob binary, rules int, findings array<struct<kind:string,start:int,end:int>>"


# With re.ASCII, letters in either case do not include the Kelvin sign or the long s.
_COMPILED = [(kind, re.compile(pattern, re.ASCII), group, least, hints) for kind, (pattern, group, least, hints) in RULES.items()]


def find_secrets(value: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets by start, then kind as listed; offsets in code points."""
    small = value.lower()
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, group, least, hints) in enumerate(_COMPILED)
        if any(hint in small for hint in hints)
        for m in pattern.finditer(value)
        if m.end(group) - m.start(group) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in text.slices(batches):
        found = [[dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t or "")] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["blob", "findings"])


def scan_versions(docs: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``docs(doc_id, text)``, and the ledger's new rows.

    The first result is ``(doc_id, blob, findings)`` with one row per input
    row; a null text counts as empty. The second has the columns of
    ``LEDGER_SCHEMA``: append it to the ledger and pass that to the next run,
    which then scans only texts that are new or that older rules have seen.
    An empty or missing ledger scans every distinct text once. Other columns
    of ``docs`` are ignored; null and repeated ids are kept as they are.
    """
    work = Workspace(docs.sparkSession, "secret_scan")
    value = F.coalesce(F.col("text").cast("string"), F.lit(""))
    versions = docs.select("doc_id", F.unhex(F.sha2(F.encode(value, "UTF-8"), 256)).alias("blob"), value.alias("text"))
    unseen = versions.select("blob", "text")
    if ledger is not None:
        seen = ledger.where(F.col("rules") == RULES_VERSION).select("blob").distinct()
        unseen = unseen.join(seen, "blob", "left_anti")
    scanned = unseen.dropDuplicates(["blob"]).mapInArrow(_scan_batches, "blob binary, findings array<struct<kind:string,start:int,end:int>>")
    new = work.keep(scanned.select("blob", F.lit(RULES_VERSION).alias("rules"), "findings"), "ledger")
    known = new if ledger is None else new.unionByName(ledger.where(F.col("rules") == RULES_VERSION)).dropDuplicates(["blob"])
    # Most texts have no secrets: only blobs with findings take part in the join back.
    with_findings = known.where(F.size("findings") > 0).select("blob", "findings")
    found = versions.select("doc_id", "blob").join(with_findings, "blob", "left")
    return found.select("doc_id", "blob", F.coalesce("findings", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("findings")), new


@F.pandas_udf(StringType())
def _masked(texts: pd.Series, starts: pd.Series, ends: pd.Series, mask: pd.Series) -> pd.Series:
    def one(value, starts, ends, mask):
        if value is None or not len(starts):
            return value
        out, at = [], 0
        for start, end in zip(starts, ends):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]])

    return pd.Series([one(*row) for row in zip(texts, starts, ends, mask)], dtype=object)


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    All rows and columns stay, ``n_chars`` included if there is one, which is
    then counted anew. Overlapping findings are masked together. A text
    without findings stays as it is, and so does a null text.
    """
    _, ledger = scan_versions(docs)
    found = ledger.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), F.col("findings.start").alias("_starts"), F.col("findings.end").alias("_ends"))
    blob = F.unhex(F.sha2(F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8"), 256))
    # Few texts have secrets: their places are sent to the texts, so that no text is shuffled.
    marked = docs.withColumn("_blob", blob).join(if_small(found, F.size("_starts")), "_blob", "left")
    spans = [F.coalesce(name, F.array().cast("array<int>")) for name in ("_starts", "_ends")]
    clean = {"text": _masked("text", *spans, F.lit(mask))}
    out = marked.withColumns(clean)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
