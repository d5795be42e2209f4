"""Secret scanning with a ledger of what was scanned before.

A text is named by its SHA-256. The ledger holds, for every such blob, the
rules (with their versions) that have been run on it and what they found. A
scan runs each rule only on blobs that the ledger has not seen under that
version, however many documents or versions of them carry the blob. Findings
are then joined back to all documents that hold the blob.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.llm.spans import SPAN, Rule, add_spans, masked
from lumen.session import cut_lineage

ASSIGNMENT = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: A key file from its first line to its END line. If that is missing, the key ends with its lines of
#: base64, of which only the last may be short. Line ends can be spelled as in source code or JSON.
KEY_NAME = r"(?:[A-Z]{2,12} )?PRIVATE KEY(?: BLOCK)?-----"
LINE_END = r"(?:\s|\\[nr])"
PRIVATE_KEY = (rf"-----BEGIN {KEY_NAME}(?:(?:[^-]++|-(?!----))*+-----END {KEY_NAME}"
               rf"|(?:{LINE_END}++[A-Za-z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+(?:{LINE_END}++[A-Za-z0-9+/]{{20,}}+={{0,2}}+)++"
               rf"(?:(?:\r?\n|\\n)[A-Za-z0-9+/]++={{0,2}}+(?=\x20*+(?:[\r\n\\\"']|\z)))?+|)")

#: Assigned credentials, cloud access keys and long hex strings.
BASE_RULES = [
    Rule("assign", ASSIGNMENT, test=lambda v: F.length(F.regexp_extract(v, ASSIGNMENT, 1)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}+", "AKIA"),
    Rule("hex", r"[0-9a-f]{16,}+"),
]
#: Formats that carry their own marker: web tokens, personal access tokens, key files, passwords in links.
MARKED_RULES = [
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", "eyJ"),
    Rule("access_token", r"gh[opsur]_[A-Za-z0-9]{36,}+", "gh"),
    Rule("private_key", PRIVATE_KEY, "PRIVATE KEY", version=2),
    Rule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@", "://", version=2),
]
RULES = BASE_RULES + MARKED_RULES


def rule_version(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_new_blobs(docs: DataFrame, text_col: str = "text", ledger: DataFrame | None = None,
                   rules: list[Rule] | None = None) -> DataFrame:
    """Entries to append to the ledger: ``blob, scanned, findings``.

    A blob that every rule has seen gives no entry. NULL texts count as empty.
    Equal texts are reduced to one before the shuffle, so a text that fills a
    third of the table reaches one task once per input partition.
    """
    rules = RULES if rules is None else rules
    wanted = F.array(*[F.lit(rule_version(r)) for r in rules])
    text = F.coalesce(docs[text_col], F.lit(""))
    blobs = docs.select(blob_id(docs[text_col]).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("due", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        blobs = (blobs.join(seen, "blob", "left")
                 .withColumn("due", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
                 .where(F.size("due") > 0))
    found = add_spans(blobs, "text", rules, "findings", wanted=None if ledger is None else
                      lambda r: F.array_contains("due", rule_version(r)))
    return found.select("blob", F.col("due").alias("scanned"), "findings")


def findings_by_document(docs: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id, blob, findings`` for every row of ``docs``, repeats included, from the ledger alone.

    Findings of rules that are not asked for, or of older versions, are left out.
    """
    rules = RULES if rules is None else rules
    current = [rule_version(r) for r in rules]
    found = (ledger.where(F.size("findings") > 0).groupBy("blob").agg(F.collect_list(F.struct("scanned", "findings")).alias("entries"))
             .select("blob", F.array_sort(F.flatten(F.transform("entries", lambda e: F.filter(
                 e["findings"], lambda s: F.exists(e["scanned"], lambda v: v.isin(current) & v.startswith(F.concat(s["kind"], F.lit("@")))))))).alias("found")))
    return (docs.select(docs[id_col].alias("doc_id"), blob_id(docs[text_col]).alias("blob")).join(found, "blob", "left")
            .select("doc_id", "blob", F.coalesce("found", F.array().cast(SPAN)).alias("findings")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger: DataFrame | None = None) -> DataFrame:
    """Scan what the ledger lacks, then give the findings of every document."""
    entries = cut_lineage(scan_new_blobs(docs, text_col, ledger))
    return findings_by_document(docs, entries if ledger is None else ledger.unionByName(entries), id_col, text_col)


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind, as in ``[hex]``.

    Rows and columns stay as they are, and so do texts without a secret, NULL
    included. ``length_col`` names a column that holds the text's length, to be
    brought up to date.
    """
    entries = cut_lineage(scan_new_blobs(docs, text_col, ledger))
    entries = entries if ledger is None else ledger.unionByName(entries)
    dirty = entries.where(F.size("findings") > 0).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("_secret_spans"))
    keyed = docs.select(*[docs[c] for c in docs.columns], blob_id(docs[text_col]).alias("_secret_blob"))
    joined = keyed.join(dirty.withColumnRenamed("blob", "_secret_of"), F.col("_secret_blob") == F.col("_secret_of"), "left")
    clean = joined.withColumn(text_col, F.when(F.col("_secret_spans").isNull(), F.col(text_col)).otherwise(masked(F.col(text_col), F.col("_secret_spans"))))
    if length_col:
        clean = clean.withColumn(length_col, F.when(F.col("_secret_spans").isNull(), F.col(length_col)).otherwise(F.length(text_col)).cast(docs.schema[length_col].dataType))
    return clean.select(*docs.columns)
