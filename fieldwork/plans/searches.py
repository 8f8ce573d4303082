"""Search-hit jobs: deduplication, source credibility, context assembly and claim checks.

Hits are always scoped by draft: every join between claims or sections and
hits is an equi-join on ``draft_id`` (and, for vocabulary overlap, on the
term), so the work grows with hits per draft, never with the corpus squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..sources.tables import read_table
from . import reports

# Link substrings that mark an authoritative source.
AUTHORITATIVE = [
    ".edu", ".gov", ".org", "wikipedia.org", "britannica.com", "nature.com", "science.org", "sciencedirect.com",
    "nytimes.com", "bbc.com", "reuters.com",
]
CITATION_WORDS = ["retrieved", "reference", "citation", "source:", "according to"]
STATISTICS = r"\d+%|\d+\s+(million|billion|thousand)"
MAX_CONTEXT_CHARS = 5000
STRIP_EDGES = r"^[.,!?;:()\[\]{}\"']+|[.,!?;:()\[\]{}\"']+$"


def dedupe(hits: DataFrame) -> DataFrame:
    """First hit (smallest result_id) per draft and key: the trimmed link, else title plus 80 content characters."""
    t = tx.strip_ws(tx.or_empty("title"))
    link = tx.strip_ws(tx.or_empty("link"))
    content = tx.strip_ws(tx.or_empty("content"))
    norm = hits.select("draft_id", "result_id", t.alias("title"), link.alias("link"), content.alias("content"), "engine")
    key = F.when(F.col("link") != "", F.col("link")).otherwise(F.concat(F.col("title"), F.substring("content", 1, 80)))
    first = norm.groupBy("draft_id", key.alias("_key")).agg(F.min("result_id").alias("result_id"))
    kept = norm.join(first.select("result_id"), "result_id")
    return kept.select(
        "draft_id", "result_id", F.when(F.col("title") == "", "untitled").otherwise(F.col("title")).alias("title"), "link", "content",
        F.coalesce("engine", F.lit("unknown")).alias("engine"),
    )


def dedupe_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised search hits, one per link (or title and content start) within each draft."""
    return dedupe(read_table(spark, sf_dir, "search_results"))


DEDUPE_SOURCES_SQL = """
WITH n AS (SELECT draft_id, result_id, trim(coalesce(title, ''), ' \t\n\r') title, trim(coalesce(link, ''), ' \t\n\r') link,
             trim(coalesce(content, ''), ' \t\n\r') content, engine FROM search_results),
k AS (SELECT *, CASE WHEN link <> '' THEN link ELSE title || left(content, 80) END AS key FROM n),
f AS (SELECT *, row_number() OVER (PARTITION BY draft_id, key ORDER BY result_id) rn FROM k)
SELECT draft_id, result_id, CASE WHEN title = '' THEN 'untitled' ELSE title END title, link, content, coalesce(engine, 'unknown') engine
FROM f WHERE rn = 1
"""


def quality(hits: DataFrame) -> DataFrame:
    link = F.lower(tx.or_empty("link"))
    content = tx.or_empty("content")
    low = F.lower(content)
    n = F.length(content)
    auth = F.lit(False)
    for d in AUTHORITATIVE:
        auth = auth | (F.instr(link, d) > 0)
    cites = F.lit(False)
    for w in CITATION_WORDS:
        cites = cites | (F.instr(low, w) > 0)
    stats = content.rlike(STATISTICS)
    raw = (F.lit(0.5) + F.when(auth, 0.2).otherwise(0.0) + F.when(n > 2000, 0.15).when(n < 500, -0.1).otherwise(0.0)
           + F.when(cites, 0.1).otherwise(0.0) + F.when(stats, 0.05).otherwise(0.0))
    reasons = F.array_compact(F.array(
        F.when(auth, F.lit("authoritative")), F.when(n > 2000, F.lit("comprehensive")), F.when(n < 500, F.lit("limited")),
        F.when(cites, F.lit("citations")), F.when(stats, F.lit("statistics")),
    ))
    return hits.select("draft_id", "result_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)).alias("score"), reasons.alias("reasons"),
                       n.cast("bigint").alias("content_length"))


def source_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credibility score of each hit from its domain, length, citation words and statistics, with reasons."""
    return quality(read_table(spark, sf_dir, "search_results")).select("result_id", "score", "reasons", "content_length")


def assemble_context(spark: SparkSession, sf_dir: str, max_chars: int = MAX_CONTEXT_CHARS) -> DataFrame:
    """Per draft: its deduplicated hits with content, each labelled with its link, joined in result_id order."""
    d = dedupe(read_table(spark, sf_dir, "search_results")).where(F.col("content") != "")
    part = F.concat(F.lit("Source: "), F.col("link"), F.lit("\n"), F.substring("content", 1, max_chars))
    parts = d.groupBy("draft_id").agg(F.array_sort(F.collect_list(F.struct("result_id", part.alias("p")))).alias("_ps"))
    return parts.select("draft_id", F.size("_ps").cast("int").alias("n_sources"), F.array_join(F.transform("_ps", lambda s: s["p"]), "\n\n").alias("context"))


ASSEMBLE_CONTEXT_SQL = f"""
WITH d AS ({DEDUPE_SOURCES_SQL})
SELECT draft_id, count(*)::INT n_sources, string_agg('Source: ' || link || chr(10) || left(content, {MAX_CONTEXT_CHARS}), chr(10) || chr(10) ORDER BY result_id) context
FROM d WHERE content <> '' GROUP BY draft_id
"""


def _terms(c: F.Column) -> F.Column:
    """Distinct lower-cased white-space pieces with edge punctuation stripped, longer than 3 characters."""
    pieces = F.transform(tx.tokens(F.lower(c), "ws"), lambda p: F.regexp_replace(p, STRIP_EDGES, ""))
    return F.array_distinct(F.filter(pieces, lambda p: F.length(p) > 3))


def context_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each section's distinct terms found in its draft's search-hit context, graded."""
    secs = reports.sections(read_table(spark, sf_dir, "report_drafts")).select("draft_id", "position", _terms(F.col("body")).alias("_t"))
    hits = read_table(spark, sf_dir, "search_results").where(tx.or_empty("content") != "")
    ctx = hits.select("draft_id", F.explode(_terms(F.col("content"))).alias("term")).distinct()
    has_ctx = ctx.select("draft_id").distinct().withColumn("_ctx", F.lit(True))
    sec_terms = secs.select("draft_id", "position", F.explode("_t").alias("term"))
    common = sec_terms.join(ctx, ["draft_id", "term"]).groupBy("draft_id", "position").agg(F.count(F.lit(1)).alias("n_common"))
    j = secs.join(common, ["draft_id", "position"], "left").join(has_ctx, "draft_id", "left")
    n_terms = F.size("_t").cast("bigint")
    score = F.when((n_terms > 0) & F.col("_ctx").isNotNull(), 100.0 * F.coalesce("n_common", F.lit(0)) / n_terms)
    grade = F.when(score >= 70, "high").when(score >= 40, "moderate").when(score.isNotNull(), "low")
    return j.select("draft_id", "position", n_terms.alias("n_terms"), F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"),
                    score.alias("score"), grade.alias("grade"))


TERM_PATTERN = r"\b[A-Z][a-z]+(?:\s+[A-Z][a-z]+)*\b|\b\d+(?:\.\d+)?%?\b"


def verify_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each extracted claim against its draft's hits: matched term share weighted by source quality."""
    cl = reports.claims(read_table(spark, sf_dir, "report_drafts"))
    found = F.regexp_extract_all(F.col("claim"), F.lit(TERM_PATTERN), 0)
    first5 = F.slice(tx.tokens(F.lower(F.col("claim")), "ws"), 1, 5)
    cl = cl.select("draft_id", "position", F.when(F.size(found) > 0, found).otherwise(first5).alias("terms"))
    hits = read_table(spark, sf_dir, "search_results").where(tx.or_empty("content") != "")
    q = quality(hits).select("result_id", F.col("score").alias("quality"))
    src = hits.select("draft_id", "result_id", F.lower("content").alias("_low")).join(q, "result_id")
    pairs = cl.join(src, "draft_id")
    m = F.size(F.filter("terms", lambda t: F.instr(F.col("_low"), F.lower(t)) > 0))
    pairs = pairs.select("draft_id", "position", "result_id", "quality", m.alias("m"), F.size("terms").alias("n_terms")).where(F.col("m") > 0)
    pairs = pairs.withColumn("ratio", F.col("m") / F.col("n_terms")).withColumn("key", F.col("ratio") * F.col("quality"))
    w = Window.partitionBy("draft_id", "position").orderBy(F.col("key").desc(), "result_id")
    ranked = pairs.withColumn("rn", F.row_number().over(w))
    agg = ranked.groupBy("draft_id", "position").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.min(F.when(F.col("rn") == 1, F.struct("ratio", "key"))).alias("_best"),
        F.array_sort(F.collect_list(F.when(F.col("rn") <= 3, F.struct("rn", "result_id")))).alias("_top"),
    )
    j = cl.select("draft_id", "position").join(agg, ["draft_id", "position"], "left")
    verified = F.coalesce(F.col("_best.ratio") >= 0.5, F.lit(False))
    conf = F.when(verified, F.col("_best.key")).otherwise(0.5 * F.coalesce(F.col("_best.ratio"), F.lit(0.0)))
    sources = F.when(verified, F.transform("_top", lambda s: s["result_id"])).otherwise(F.array().cast("array<bigint>"))
    return j.select("draft_id", "position", verified.alias("verified"), conf.alias("confidence"), sources.alias("supporting_sources"),
                    F.coalesce("total_matches", F.lit(0)).cast("int").alias("total_matches"))


WITH_SQL = ["dedupe_sources", "assemble_context"]
