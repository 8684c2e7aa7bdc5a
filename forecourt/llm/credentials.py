"""Detects and redacts credentials by linking related spans, using only Spark SQL functions.

Strong spans, such as a long value assigned to ``password``, are always reported. A short password,
a username or a server address is inconclusive alone. These weak spans are reported only if an
interval join finds a complementary span anywhere in the same scope: a secret needs an identifier or
an endpoint, and those need a secret. Blank lines and ``[section]`` headings end a scope.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.partitioning import repartition_by_keys
from forecourt.sources.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class CredentialPattern:
    """A rule that extracts spans from the leftmost non-overlapping matches of ``pattern``.

    The span is the match without its leading ``label``, and is kept only if it matches ``check``.
    A ``context`` at the start of the match is excluded from both the label and the span.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    label: str = ""
    check: str = ""
    context: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_LABEL = rf"[A-Za-z_ ]+{_ASSIGNMENT}"
_BASE64 = "[A-Za-z0-9+/]"
_URL_USER = r"://[^\s:/@]++"
_URL_PASSWORD = r"[^\s/@]++"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        label=_LABEL,
        check="^.{12}",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}", strong=True),
    CredentialPattern(
        "password",
        SECRET,
        r"(?i)(?:p(?:assword|asswd|assphrase|wd|rivate_?key)|secret(?:_?key)?|token"
        rf"""|a(?:pi|ccess|ccount)_?key){_ASSIGNMENT}[^\s"',;]{{4,}}""",
        label=_LABEL,
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        f"{_URL_USER}:{_URL_PASSWORD}(?=@)",
        label=":",
        context=_URL_USER,
    ),
    CredentialPattern(
        "key",
        SECRET,
        rf"""(?<![^\s"'=:,(])(?!//){_BASE64}{{32,}}={{0,2}}""",
        check="^(?=.*[A-Z])(?=.*[a-z]).*[0-9+/]",
    ),
    CredentialPattern(
        "identifier",
        IDENTIFIER,
        r"(?i)(?<![a-z])(?:user(?:[_ ]?(?:name|id))?|login|uid|account(?:_?(?:name|id))?"
        rf"|(?:client|app|key)_?id){_ASSIGNMENT}[A-Za-z0-9_.@+-]{{2,}}",
        label=_LABEL,
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        r"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
        rf"""|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}[^\s"'<>,;]{{2,}})""",
        label=rf"[A-Za-z]+(?!://){_ASSIGNMENT}",
    ),
    CredentialPattern(
        "boundary", BOUNDARY, r"\n(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\]\r?\n)"
    ),
)

FINDINGS_TYPE = (
    "array<struct<kind:string,label_start:bigint,start:bigint,end:bigint,"
    "strong:boolean,linked:boolean>>"
)


def find_credentials(
    docs: DataFrame,
    *,
    reach: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``findings``, sorted by start and then in ``CREDENTIAL_PATTERNS`` order.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and flags whether
    it is ``strong`` and whether it is ``linked`` to a complementary span in its scope. If ``reach``
    is set, that span must be at most ``reach`` characters away. The span of an assignment is its
    value; the full match, including the name, begins at ``label_start``. Null and empty texts have
    no findings. Each row is scanned independently, regardless of its ID and length. Other columns
    are ignored, and no text is shuffled.
    """
    candidate_text = F.when(
        _may_contain_credentials(text_column), F.col(text_column).cast("string")
    )
    indexed_docs = docs.select(
        F.monotonically_increasing_id(), id_column, candidate_text
    )
    indexed_docs = materialize(indexed_docs.toDF("row", "id", "text"))
    finding = F.struct("kind", "label_start", "start", "end", "strong", "linked").alias(
        "finding"
    )
    sorted_findings = F.array_sort(F.collect_list(F.struct("start", "rank", finding)))
    findings = (
        _find_reportable_spans(indexed_docs, reach)
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return indexed_docs.join(findings, "row", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("findings", F.array().cast(FINDINGS_TYPE)).alias("findings"),
    )


def redact_credentials(
    docs: DataFrame,
    *,
    marker: str = "[REDACTED]",
    reach: int | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans reported by :func:`find_credentials` with ``marker``.

    Overlapping or adjacent spans share one marker. All rows and other columns are preserved, and
    null text stays null. Texts with no secret match pass through unchanged; only the rest are
    materialized and shuffled.
    """
    candidates = docs.filter(_may_contain_credentials(text_column)).select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")
    )
    candidates = materialize(candidates)
    text = F.col("document")[text_column]
    spans = _find_reportable_spans(candidates.select("row", text.alias("text")), reach)

    doc_window = Window.partitionBy("row").orderBy("start", "rank")
    previous_end = F.max("byte_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.zeroifnull("resume").alias("start"), F.col("byte_start").alias("end")
    )
    starts_redaction = F.col("byte_start") > F.coalesce("resume", F.lit(-1))
    gaps = (
        spans.withColumn("resume", previous_end)
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.when(starts_redaction, gap))).alias("gaps"),
            F.max("byte_end").alias("rest"),
        )
    )

    def slice_text(start: Column, end: Column) -> Column:
        # Slice by byte offset to avoid counting the characters before each slice.
        segment = text.cast("binary").substr(
            (start + 1).cast("int"), (end - start).cast("int")
        )
        return segment.cast("string")

    segments = F.transform("gaps", lambda gap: slice_text(gap["start"], gap["end"]))
    segments = F.array_append(segments, slice_text(F.col("rest"), F.octet_length(text)))
    redacted_text = F.coalesce(F.array_join(segments, marker), text)
    redacted_docs = candidates.join(gaps, "row", "left").select(
        F.col("document").withField(text_column, redacted_text).alias("document")
    )
    return docs.filter(~_may_contain_credentials(text_column)).union(
        redacted_docs.select("document.*")
    )


def _may_contain_credentials(text_column: str) -> Column:
    """Check for a strong or secret pattern match, without which a text can have no findings.

    Labelled patterns are the most expensive, so they are skipped for texts without a separator.
    """
    text = F.col(text_column)
    rules = [rule for rule in CREDENTIAL_PATTERNS if rule.strong or rule.role == SECRET]
    has_unlabelled_match = reduce(
        or_, (text.rlike(rule.pattern) for rule in rules if not rule.label)
    )
    has_labelled_match = reduce(
        or_, (text.rlike(rule.pattern) for rule in rules if rule.label)
    )
    return F.coalesce(
        has_unlabelled_match | text.rlike("[:=]") & has_labelled_match, F.lit(False)
    )


def _find_reportable_spans(texts: DataFrame, reach: int | None) -> DataFrame:
    """Return the strong spans and the linked weak spans."""
    if reach is not None and reach < 1:
        raise ValueError("reach must be positive")
    spans = materialize(_locate_spans(texts.filter(F.col("text").isNotNull())))
    flagged_spans = (
        _link_in_scope(spans) if reach is None else _link_within_distance(spans, reach)
    )
    return flagged_spans.filter(F.col("strong") | F.col("linked"))


def _link_in_scope(spans: DataFrame) -> DataFrame:
    """Link all spans in any scope that has a secret and another role, without a self-join."""
    is_secret = F.col("role") == SECRET
    scope_window = Window.partitionBy("row", "scope")
    is_linked = F.bool_or(is_secret).over(scope_window) & F.bool_or(~is_secret).over(
        scope_window
    )
    return spans.withColumn("linked", is_linked)


def _link_within_distance(spans: DataFrame, reach: int) -> DataFrame:
    """Link complementary spans in the same scope that are at most ``reach`` characters apart.

    The range join uses bins of ``reach`` characters, so each span is compared with a bounded number
    of neighbours, even in a dump that forms one long scope.
    """
    start, end = F.col("start"), F.col("end")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(lower / reach), F.floor(upper / reach))
        ).alias("bin")

    left_spans = spans.select("*", explode_bins(start - reach, end + reach))
    right_spans = spans.select(
        "row",
        "scope",
        explode_bins(start, end),
        F.struct("start", "end", "role").alias("other"),
    )
    links = (
        left_spans.join(right_spans, ["row", "scope", "bin"])
        .filter(
            (F.col("other.start") <= end + reach)
            & (F.col("other.end") >= start - reach)
        )
        .filter((F.col("role") == SECRET) != (F.col("other.role") == SECRET))
        .select("row", "rank", "start", F.lit(True).alias("linked"))
        .distinct()
    )
    return spans.join(links, ["row", "rank", "start"], "left").fillna({"linked": False})


def _locate_spans(texts: DataFrame) -> DataFrame:
    """Compute span offsets and scopes, dropping weak spans inside a strong one of the same role."""
    matches = texts.select(
        "row", F.inline(F.concat(*(_match_spans(rule) for rule in CREDENTIAL_PATTERNS)))
    )
    pattern_window = Window.partitionBy("row", "rank").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(pattern_window)
    byte_end = F.sum(F.col("byte_gap") + F.col("byte_length")).over(pattern_window)
    doc_window = Window.partitionBy("row").orderBy("start", "rank")
    role_window = Window.partitionBy("row", "role").orderBy("start", "rank")
    return (
        repartition_by_keys(matches, "row")
        .withColumns({"end": end, "byte_end": byte_end})
        .filter("passes")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("label_start", F.col("start") - F.col("label"))
        .withColumn("byte_start", F.col("byte_end") - F.col("byte_length"))
        .withColumn("scope", F.count_if(F.col("role") == BOUNDARY).over(doc_window))
        .withColumn(
            "covered", F.max(F.when(F.col("strong"), F.col("end"))).over(role_window)
        )
        .filter(F.col("strong") | (F.col("end") > F.zeroifnull("covered")))
        .filter(F.col("role") != BOUNDARY)
        .drop(
            "place",
            "gap",
            "label",
            "length",
            "byte_gap",
            "byte_length",
            "passes",
            "covered",
        )
    )


def _match_spans(rule: CredentialPattern) -> Column:
    """Measure each match and the gap before it, since Spark does not return match offsets."""
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match")
    match_gap_pairs = F.arrays_zip(matches, F.split("text", rule.pattern).alias("gap"))

    def build_span(pair: Column, index: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        if rule.context:
            context = F.regexp_extract(match, f"^(?:{rule.context})", 0)
            gap = F.concat(gap, context)
            match = F.substr(match, F.length(context) + 1)
        label_length = F.length(F.regexp_extract(match, f"^(?:{rule.label})", 0))
        span = F.substr(match, label_length + 1)
        fields = {
            "kind": F.lit(rule.kind),
            "rank": F.lit(CREDENTIAL_PATTERNS.index(rule)),
            "role": F.lit(rule.role),
            "strong": F.lit(rule.strong),
            "place": index,
            "gap": F.length(gap) + label_length,
            "label": label_length,
            "length": F.length(span),
            "byte_gap": F.octet_length(gap) + label_length,
            "byte_length": F.octet_length(span),
            "passes": span.rlike(rule.check),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(
        F.filter(match_gap_pairs, lambda pair: pair["match"].isNotNull()), build_span
    )
