"""Incremental secret scanning across all versions of a set of files. No rule scans the same content twice.

Each distinct content is a *blob*, addressed by its SHA-256. The ledger records which rule versions have scanned each
blob and the offsets of their findings; it never stores the secrets themselves. All processing runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill.functions.quoting import identifier, is_in, literal
from factmill.llm.spans import Rule, sort_spans
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written
from factmill.sources.outputs import Table

_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""

# Generic secret patterns: credential assignments, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_REGEX,
        accept=f"length(regexp_extract(found, {literal(_ASSIGNMENT_REGEX)}, 2)) >= 6",
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", keyword="AKIA"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Patterns for specific credential types with published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        keyword="PRIVATE KEY",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", keyword=".eyJ"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", keyword="_"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", keyword="://"),
)

RULES = GENERIC_RULES + FORMAT_RULES

_SCAN_SCHEMA = "blob binary, rules array<string>, findings array<struct<start:int,end:int,kind:string,rule:string>>"


class SecretLedger:
    """Ledger of scan results at ``path``. It is empty until the first scan, and a failed scan leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self.scans = Table(spark, path, StructType.fromDDL(_SCAN_SCHEMA))

    def scan(
        self, versions: DataFrame, keys: Sequence[str], rules: Sequence[Rule] = RULES
    ) -> DataFrame:
        """Incrementally scan the ``text`` of all ``versions``, update the ledger, and return each row's findings.

        ``keys`` are the columns that locate a file version, such as path and commit. The result contains the keys, the
        ``blob`` hash and its ``findings``: spans sorted by offset, each with its ``rule`` version. There is one output
        row per input row, including rows with null or duplicate keys. Null text is treated as empty.
        """
        text = F.coalesce("text", F.lit(""))
        location = F.struct(*map(identifier, keys))
        hashed = versions.select(
            location.alias("place"),
            F.unhex(F.sha2(text, 256)).alias("blob"),
            text.alias("text"),
        )
        locations = written(hashed.drop("text"))
        self._scan_unseen(hashed, self._unseen(locations, rules), rules)

        active_findings = f"filter(findings, finding -> {is_in('finding.rule', (rule.version for rule in rules))})"
        findings = (
            self.scans.read()
            .filter("size(findings) > 0")
            .groupBy("blob")
            .agg(F.flatten(F.collect_list(F.expr(active_findings))).alias("findings"))
        )
        sorted_findings = sort_spans(
            "coalesce(findings, array())", [rule.kind for rule in rules]
        )
        joined = skew_join(locations, findings, ["blob"], "left")
        return joined.select(
            "place.*", "blob", F.expr(sorted_findings).alias("findings")
        )

    def _unseen(self, locations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs with pending rules, with a flag per rule and the hash of one location to read the text from."""
        scanned = (
            self.scans.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_flags = F.array(
            *(
                ~F.array_contains(F.coalesce("seen", F.array()), rule.version)
                for rule in rules
            )
        )
        blobs = locations.groupBy("blob").agg(
            F.min(F.xxhash64("place")).alias("holder")
        )
        flagged = blobs.join(scanned, "blob", "left").select(
            "blob", "holder", pending_flags.alias("due")
        )
        return written(flagged.filter(F.array_contains("due", True)))

    def _scan_unseen(
        self, hashed: DataFrame, pending_blobs: DataFrame, rules: Sequence[Rule]
    ) -> None:
        if pending_blobs.isEmpty():
            return
        applied = F.array_compact(
            F.array(
                *(F.when(F.col("due")[i], rule.version) for i, rule in enumerate(rules))
            )
        )
        findings = (
            F.expr(
                f"if(due[{i}], {rule.spans('text', rule=literal(rule.version))}, array())"
            )
            for i, rule in enumerate(rules)
        )
        texts = hashed.select("blob", F.xxhash64("place").alias("holder"), "text")
        to_scan = texts.join(pending_blobs, ["blob", "holder"])
        self.scans.append(
            to_scan.select(
                "blob", applied.alias("rules"), F.concat(*findings).alias("findings")
            ).distinct()
        )
