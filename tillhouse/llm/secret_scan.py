"""Detect credentials and classify them as examples or live by how widely they occur. DataFrame functions only.

A string shared by many unrelated owners is treated as a copied example; a random-looking string with a single
owner is probably a real key. Candidates are hashed at extraction, so plaintext secrets are never shuffled or
stored, and document text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import (
    DOC_KEY,
    as_column,
    bind,
    doc_key,
    materialise,
    join_on_doc_key,
    workspace,
)
from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup


@dataclass(frozen=True)
class Detector:
    """A rule that detects secrets in the leftmost, non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the secret and must end where the match ends. A match is dropped if its secret is
    shorter than ``min_length`` or does not match the ``must_have`` regex. The span covers the whole match, or just
    the secret with ``secret_only``. Matches from a ``tentative`` detector are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    must_have: str = ""
    tentative: bool = False
    secret_only: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "url",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=8,
        tentative=True,
        secret_only=True,
    ),
    Detector(
        "opaque",
        r"[A-Za-z0-9+_-]{24,}",
        must_have=r"^(?=.*[a-z])(?=.*[A-Z])(\D*+\d){3}",
        tentative=True,
    ),
)

# Common placeholders used in place of real credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|123456|abcdef|(.)\1{5}"
_MIN_DISTINCT_CHARACTERS = 7
SPAN_TYPE = "struct<kind:string,start:long,end:long,verdict:string,repositories:long,owners:long>"


def _is_plausible_secret(secret: Column) -> Column:
    """Check for letters mixed with digits or symbols, enough distinct characters, and no placeholder pattern."""
    has_enough_distinct_chars = (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike("[A-Za-z]")
        & secret.rlike("[^A-Za-z_.]")
        & ~secret.rlike(PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _extract_matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return an array of the detector's matches, or null if there are none.

    ``advance`` is the number of code points from the end of the previous match to the end of the current one.
    """
    pattern = lit(detector.pattern)

    def build_match_record(candidate: Column, match_index: Column) -> Column:
        secret = candidate["secret"]
        is_accepted = (F.length(secret) >= detector.min_length) & secret.rlike(
            detector.must_have
        )
        return struct(
            lit(detector_index).alias("detector"),
            match_index.alias("place"),
            candidate["advance"].alias("advance"),
            candidate["length"].alias("length"),
            when(is_accepted, unhex(sha2(secret, 256))).alias("secret_hash"),
            _is_plausible_secret(secret).alias("looks_live"),
        )

    def compute_extent(gap: Column, match: Column) -> Column:
        return struct(
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
        )

    def build_candidate(secret: Column, extent: Column) -> Column:
        length = F.length(secret) if detector.secret_only else extent["length"]
        return struct(
            secret.alias("secret"),
            extent["advance"].alias("advance"),
            length.alias("length"),
        )

    def build_match_records(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        extents = zip_with(gaps, matches, compute_extent)
        secrets = (
            regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else matches
        )
        return when(
            size(matches) > 0,
            transform(zip_with(secrets, extents, build_candidate), build_match_record),
        )

    return bind(regexp_extract_all(text, pattern, 0), build_match_records)


def _resolve_spans(matches: DataFrame) -> DataFrame:
    """Return accepted matches with ``start`` and ``end`` offsets, dropping tentative ones contained in another span."""
    is_tentative = col("detector").isin(
        [index for index, detector in enumerate(DETECTORS) if detector.tentative]
    )
    cumulative_window = (
        Window.partitionBy(*DOC_KEY, "detector")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.drop("repository", "owner")
        .distinct()
        .repartition(*DOC_KEY)
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter(col("secret_hash").isNotNull())
        .withColumns({"start": col("end") - col("length"), "tentative": is_tentative})
        .withColumn(
            "covered",
            coalesce(F.max("end").over(preceding_window), lit(0)) >= col("end"),
        )
        .filter(~(col("tentative") & col("covered")))
    )


def _count_repositories_and_owners(matches: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret, aggregating in stages to avoid skew on common secrets."""
    occurrences = (
        matches.filter(col("secret_hash").isNotNull())
        .select("secret_hash", "owner", "repository")
        .distinct()
    )
    by_owner = occurrences.groupBy("secret_hash", "owner").agg(
        count("*").alias("repositories")
    )
    return by_owner.groupBy("secret_hash").agg(
        F.sum("repositories").alias("repositories"), count("*").alias("owners")
    )


def scan_secrets(
    docs: DataFrame,
    *,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan ``docs`` for secrets, returning ``doc_id`` and ``spans`` (an array of ``SPAN_TYPE``) for each input row.

    Offsets are in code points with an exclusive end. Spans are sorted by start, then ``DETECTORS`` order.
    The verdict is:

    - ``example`` if the secret has at least ``example_owners`` owners, or has multiple owners and appears in at
      least ``example_repositories`` repositories;
    - ``live`` if it is below those thresholds and looks random;
    - ``placeholder`` otherwise.

    Null and empty texts have no spans. All null owners count as one owner, and an owner's null repositories
    as one repository. Duplicate rows get the same spans and are counted once. Other columns are ignored.
    """
    origin_hashes = [
        xxhash64(as_column(repository)).alias("repository"),
        xxhash64(as_column(owner)).alias("owner"),
    ]
    texts = docs.select(
        *doc_key(id_column, text_column),
        *origin_hashes,
        as_column(text_column).alias("text"),
    )
    matches_by_detector = array(
        *(
            _extract_matches(col("text"), detector, index)
            for index, detector in enumerate(DETECTORS)
        )
    )
    all_matches = flatten(
        F.filter(matches_by_detector, lambda matches: matches.isNotNull())
    )

    owners = col("owners")
    repositories = col("repositories")
    is_example = (owners >= example_owners) | (
        (owners > 1) & (repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    kind = lit([detector.kind for detector in DETECTORS])[col("detector")]
    span = struct(kind, "start", "end", verdict, repositories, owners).cast(SPAN_TYPE)
    sorted_spans = sort_array(
        collect_list(struct("start", "detector", span.alias("span")))
    )["span"]

    with workspace(docs.sparkSession, "secrets") as work:
        matches = work.table(
            texts.select(*DOC_KEY, "repository", "owner", inline(all_matches))
        )
        hot_key_hashes = find_hot_key_hashes(matches, ["secret_hash"])
        spans_with_counts = join_lookup(
            _resolve_spans(matches),
            work.table(_count_repositories_and_owners(matches)),
            ["secret_hash"],
            hot=hot_key_hashes,
        )
        findings = spans_with_counts.filter(~col("tentative") | (verdict == "live"))
        spans = materialise(
            findings.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans")), "secrets"
        )

    rows = join_on_doc_key(texts.select(*DOC_KEY), spans)
    return rows.select(
        "doc_id", coalesce("spans", array().cast(f"array<{SPAN_TYPE}>")).alias("spans")
    )
