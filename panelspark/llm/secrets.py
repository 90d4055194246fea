"""Incremental secret scan over document versions.

Every version of a document is addressed by the SHA-256 digest of its text.  A
ledger keeps what was found for each (digest, rule version), so a run scans
only texts that no earlier run has seen under the current rules, copies are
scanned once, and findings are joined back to every document with that text.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.expressions import let, set_others_aside, text_or_empty
from panelspark.session import new_table_path, source_table_path
from panelspark.sources.files import path_exists
from panelspark.sources.tables import table_file


class Rule(NamedTuple):
    """A secret pattern.  A match counts when its ``group`` has at least
    ``min_chars`` characters; shorter matches still use up their text."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# A key with all its lines, up to its end line.  If that is missing, the header
# and base64 lines that follow; line breaks may be written as escapes.
_BREAK = r"(?:\s|\\[nrt])"
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----|"
    rf"(?:{_BREAK}*+(?:Proc-Type|DEK-Info): [^\r\n\\]*+)*+(?:{_BREAK}*+[A-Za-z0-9+/=]{{32,}})*+"
    rf"(?:{_BREAK}++[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|\z)))?)"
)
# In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private-key", PRIVATE_KEY),
    Rule("code-host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
# Raise when a rule changes: every text then counts as unseen again.
RULE_VERSION = 2


def _matches(text: Column, rank: int, rule: Rule) -> Column:
    """One element per match: its rule, its number, code points between it and
    the match before, its length, and whether it is long enough to be a secret."""
    def group(n: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(n))

    parts = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), group(0).alias("match"), group(rule.group).alias("secret"))
    return F.transform(F.filter(parts, lambda x: x["match"].isNotNull()), lambda x, i: F.struct(
        F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), i.alias("n"), F.char_length(x["gap"]).alias("gap"), F.char_length(x["match"]).alias("length"),
        (F.char_length(x["secret"]) >= rule.min_chars).alias("found")))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for the texts in ``versions`` (``blob``, ``text``) that
    ``ledger`` lacks under the current rules.

    Returns ``blob``, ``rule_version`` and ``spans``: structs of ``start``,
    ``rank`` (place of the kind in ``RULES``), ``kind`` and ``end``, in order.
    Starts count code points from 0, ends are exclusive.
    """
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == RULE_VERSION).select("blob")
        versions = versions.join(seen, "blob", "left_anti")
    blobs = versions.dropDuplicates(["blob"])
    text = F.col("text")
    hits = [_matches(text, i, r) for i, r in enumerate(RULES)]
    by_rule = [F.when(text.rlike(r.pattern), h).otherwise(F.slice(h, 1, 0)) for r, h in zip(RULES, hits)]
    matches = blobs.select("blob", F.explode_outer(F.concat(*by_rule)).alias("m"))
    # A match's place is a running sum over its text's matches of that rule.
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(Window.partitionBy("blob", "m.rank").orderBy("m.n"))
    span = F.struct((F.col("end") - F.col("m.length")).alias("start"), "m.rank", "m.kind", "end")
    return (matches.withColumn("end", end).groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.when(F.col("m.found"), span))).alias("spans"))
            .select("blob", F.lit(RULE_VERSION).alias("rule_version"), "spans"))


def with_findings(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with a column ``spans``: the secrets in each whole ``text``.

    ``ledger`` is the path of a lasting ledger.  Texts that it knows under the
    current rules are not scanned again, and new rows are added to it before they
    are joined back.  Runs that overlap may add a text twice, with equal findings.
    A NULL text counts as empty and has no spans; repeated rows all get
    their findings; an existing column ``spans`` is replaced.
    """
    spark = docs.sparkSession
    ledger = ledger or new_table_path(spark, "secret_ledger")
    earlier = spark.read.parquet(ledger) if path_exists(spark, ledger) else None
    keyed = docs.drop("spans").withColumn("_blob", F.sha2(text_or_empty("text"), 256))
    scan_unseen(keyed.select(F.col("_blob").alias("blob"), text_or_empty("text").alias("text")), earlier).write.mode("append").parquet(ledger)
    known = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    # Texts without findings need no partner, which keeps the ledger side small.
    found = known.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), "spans").dropDuplicates(["_blob"])
    return (keyed.join(found, "_blob", "left").drop("_blob")
            .withColumn("spans", F.coalesce("spans", F.array().cast(known.schema["spans"].dataType))))


def redacted(text: Column) -> Column:
    """``text`` with every secret replaced by a label of its kind.  What names
    the secret stays.  Secrets end where their match ends."""
    def one(t: Column, rule: Rule) -> Column:
        whole = F.regexp_extract_all(t, F.lit(rule.pattern), F.lit(0))
        secret = F.regexp_extract_all(t, F.lit(rule.pattern), F.lit(rule.group))
        parts = F.arrays_zip(F.split(t, rule.pattern).alias("gap"), whole.alias("match"), secret.alias("secret"))
        return F.when(t.rlike(rule.pattern), F.array_join(F.transform(parts, lambda x: F.concat(x["gap"], F.when(
            F.char_length(x["secret"]) >= rule.min_chars,
            F.concat(F.left(x["match"], F.char_length(x["match"]) - F.char_length(x["secret"])), F.lit(f"[{rule.kind}]"))).otherwise(
            F.coalesce(x["match"], F.lit(""))))), "")).otherwise(t)

    # Keys go first, as a label inside a key would break it up.  Each rule uses
    # its text several times, so the text is bound to a name: written out, the
    # expression would grow fivefold with every rule.
    return reduce(lambda t, rule: let(t, lambda bound: one(bound, rule)), sorted(RULES, key=lambda r: r.kind != "private-key"), text)


def redact_documents(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """All documents, with secrets taken out of those that have any and
    ``n_chars``, if there is such a column, brought up to date."""
    found = F.size("spans") > 0
    rows, names = set_others_aside(docs)
    rows = with_findings(rows, ledger).select(*names.values(), found.alias("_found"),
                                              F.when(found, redacted(F.col("text"))).otherwise(F.col("text")).alias("text"))
    if "n_chars" in names:
        old = names["n_chars"]
        rows = rows.withColumn(old, F.when(F.col("_found"), F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col(old)))
    return rows.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, places and a digest of the places
    found by the assignment, access-key and hexadecimal rules."""
    docs = spark.read.parquet(table_file(root, "documents")).select("doc_id", "text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return with_findings(docs, source_table_path(spark, "secret_ledger", root)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
