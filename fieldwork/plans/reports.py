"""Report draft jobs: word counts, corpus statistics, text transforms and document quality gates.

Per-draft measures are projections over the text column (regular expressions
and array functions in the JVM). Corpus statistics explode tokens once and
aggregate them with partial aggregation per topic, so a topic with many
drafts is combined map-side before its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..session import work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table

LENGTH_LO, LENGTH_HI = 950, 1050
MIN_CITATIONS = 5
EXPECTED_SECTIONS = ["Introduction", "Key Findings", "Recommendations", "Conclusion"]
GATE_SECTIONS = ["Introduction", "Conclusion"]
BRACKET_CITATION = r"\[[^\[\]]{3,}\](?!\()"
SOURCE_TAG = r"\[Source:[^\]]*\]"

# Topic to subject area: the first rule with a keyword contained in the lower-cased topic wins.
TOPIC_RULES = [
    (["ci/cd", "continuous", "deployment"], "DevOps and Software Engineering"),
    (["mlops", "machine learning", "ml"], "Machine Learning Operations"),
    (["api", "rest", "graphql"], "API Development"),
    (["gradio"], "UI/UX and Application Development"),
]
DEFAULT_AREA = "Software Engineering and Data Science"

# Claim patterns, case ignored: percentages, years, large counts, approximations, trends, attributions.
CLAIM_PATTERNS = [
    r"\d+%",
    r"\d{4}",
    r"\d+\s+(million|billion|thousand)",
    r"(approximately|about|over|under|nearly)\s+\d+",
    r"(increase|decrease|grow|decline)d?\s+(by|to)",
    r"according to|research shows|studies indicate",
]

# Fact patterns for ranking sentences, matched as whole words, case ignored.
FACT_PATTERNS = [
    r"\b(agent|agents|agentic ai|llm|tool|framework|langgraph|langchain)\b",
    r"\b(enables?|allows?|provides?|implements?|uses?)\b",
    r"\b\d+\b",
    r"\b(through|via|using|by)\b",
]


def drafts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "report_drafts")


def word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every draft under the five tokenisation rules."""
    d = drafts(spark, sf_dir)
    return d.select("draft_id", *[tx.word_count("text", r).alias(r) for r in ("ws", "word", "alnum", "hyphenated", "ascii")])


def markdown_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words after removing Markdown marks; after removing heading lines and source tags; after removing code, images and links."""
    t = tx.or_empty("text")
    marks = F.regexp_replace(t, r"[#*_`\[\]]", "")
    heads = F.regexp_replace(F.regexp_replace(t, r"(?m)^#.*$", ""), SOURCE_TAG, "")
    code = F.regexp_replace(t, r"(?s)```.*?```", "")
    code = F.regexp_replace(code, r"!\[[^\]]*\]\([^)]*\)", "")
    code = F.regexp_replace(code, r"\[([^\]]*)\]\([^)]*\)", "$1")
    return drafts(spark, sf_dir).select(
        "draft_id", tx.word_count(marks).alias("strip_marks"), tx.word_count(heads).alias("strip_heads"), tx.word_count(code).alias("strip_code")
    )


def _top_word(d: DataFrame) -> DataFrame:
    words = d.select("draft_id", F.posexplode(tx.tokens(F.lower(tx.or_empty("text")), "alnum")).alias("pos", "word"))
    per = words.groupBy("draft_id", "word").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    best = per.groupBy("draft_id").agg(F.max(F.struct(F.col("n"), (-F.col("first")).alias("f"), F.col("word"))).alias("_b"))
    return best.select("draft_id", F.col("_b.word").alias("top_word"))


def text_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Characters with and without spaces, words, mean word length, sentence counts and commonest word."""
    d = drafts(spark, sf_dir)
    t = tx.or_empty("text")
    n_chars = F.length(t).cast("bigint")
    no_sp = F.length(F.replace(t, F.lit(" "), F.lit(""))).cast("bigint")
    words = tx.word_count(t)
    segs = F.size(F.filter(F.split(t, r"[.!?]+", -1), lambda p: p.rlike(r"[^ \t\n\r\f\x0B]"))).cast("bigint")
    base = d.select(
        "draft_id", n_chars.alias("chars"), no_sp.alias("chars_no_spaces"), words.alias("words"),
        F.when(words == 0, F.lit(0.0)).otherwise(no_sp / words).alias("mean_word_length"),
        tx.count_matches(t, r"[.!?]").alias("sentences_marks"), segs.alias("sentences_segments"),
    )
    return base.join(_top_word(d), "draft_id", "left")


def _topic_words(d: DataFrame) -> DataFrame:
    return d.select("topic", "draft_id", F.posexplode(tx.tokens(F.lower(tx.or_empty("text")), "alnum")).alias("pos", "word"))


def frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = _topic_words(drafts(spark, sf_dir))
    per = w.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("draft_id", "pos")).alias("_first"))
    order = Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("_first"))
    return per.select("topic", "word", F.col("n").cast("bigint"), F.row_number().over(order).cast("bigint").alias("rank"))


def word_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-cased word counts per topic, ranked by count then first appearance."""
    return frequencies(spark, sf_dir)


def top_words(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent words per topic with word-cloud weights 12..48."""
    f = frequencies(spark, sf_dir).where(F.col("rank") <= k)
    w = Window.partitionBy("topic")
    lo, hi = F.min("n").over(w), F.max("n").over(w)
    weight = F.when(hi == lo, F.lit(24.0)).otherwise(12.0 + 36.0 * (F.col("n") - lo) / (hi - lo))
    return f.select("topic", "rank", "word", "n", weight.alias("weight"))


def vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct lower-cased words per draft, and per topic over all its drafts (draft_id null)."""
    d = drafts(spark, sf_dir)
    per_draft = d.select("topic", "draft_id", F.size(F.array_distinct(tx.tokens(F.lower(tx.or_empty("text")), "alnum"))).cast("bigint").alias("n_distinct"))
    per_topic = _topic_words(d).groupBy("topic").agg(F.count_distinct("word").alias("n_distinct"))
    topics = d.select("topic").distinct().join(per_topic, "topic", "left")
    return per_draft.unionByName(topics.select("topic", F.lit(None).cast("bigint").alias("draft_id"), F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def length_and_char_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic: how many words have each length, and how often each non-space character occurs."""
    d = drafts(spark, sf_dir)
    lengths = d.select("topic", F.explode(tx.tokens("text", "ws")).alias("w")).groupBy("topic", F.length("w").cast("string").alias("item")).agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("kind", F.lit("length"))
    chars = d.select("topic", F.explode(tx.chars(F.lower("text"))).alias("item")).where(~F.col("item").rlike(r"^\s$"))
    chars = chars.groupBy("topic", "item").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("char"))
    return lengths.unionByName(chars).select("topic", "kind", "item", F.col("n").cast("bigint"))


EMAIL = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"


def extract_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every e-mail address of every report in order of appearance, repeats included."""
    d = drafts(spark, sf_dir)
    return d.select("draft_id", F.posexplode(F.regexp_extract_all(tx.or_empty("text"), F.lit(EMAIL), 0)).alias("position", "email")).select(
        "draft_id", F.col("position").cast("int"), "email"
    )


EXTRACT_EMAILS_SQL = f"""
SELECT draft_id, (generate_subscripts(m, 1) - 1)::INT AS position, unnest(m) AS email
FROM (SELECT draft_id, regexp_extract_all(coalesce(text, ''), '{EMAIL}') m FROM report_drafts)
"""


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat form (single spaces, capitalised sentence starts) and layout form of each report."""
    return drafts(spark, sf_dir).select("draft_id", tx.flat_text("text").alias("flat"), tx.layout_text("text").alias("layout"))


def remove_punctuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report with only letters, digits and white space kept."""
    return drafts(spark, sf_dir).select("draft_id", tx.remove_punctuation("text").alias("text"))


def convert_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upper, lower, title and alternating case of each report."""
    return drafts(spark, sf_dir).select(
        "draft_id", F.upper("text").alias("upper"), F.lower("text").alias("lower"), tx.title_case("text").alias("title"),
        tx.alternate_case("text").alias("alternate"),
    )


def reverse_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word order reversed, characters reversed, and each word's characters reversed."""
    return drafts(spark, sf_dir).select(
        "draft_id", tx.reverse_words("text").alias("words"), F.reverse("text").alias("chars"), tx.reverse_each_word("text").alias("each_word")
    )


def slugify_titles(spark: SparkSession, sf_dir: str, max_len: int = 50) -> DataFrame:
    """A file-safe slug from each report's title line, or its topic when there is none."""
    d = drafts(spark, sf_dir)
    title = F.regexp_extract(tx.or_empty("text"), r"(?m)^# (.*)$", 1)
    has = tx.or_empty("text").rlike(r"(?m)^# ")
    source = F.when(has, title).otherwise(F.col("topic"))
    slug = F.substring(F.regexp_replace(F.lower(source), r"[^\p{L}\p{N}]+", "_"), 1, max_len)
    return d.select("draft_id", source.alias("source"), slug.alias("slug"))


def length_status(words: F.Column, lo: int = LENGTH_LO, hi: int = LENGTH_HI) -> tuple[F.Column, F.Column]:
    status = F.when(words < lo, "TOO_SHORT").when(words > hi, "TOO_LONG").otherwise("PASS")
    gap = F.when(words < lo, F.lit(lo) - words).when(words > hi, words - F.lit(hi)).otherwise(F.lit(0)).cast("bigint")
    return status, gap


def length_gate(spark: SparkSession, sf_dir: str, lo: int = LENGTH_LO, hi: int = LENGTH_HI) -> DataFrame:
    """PASS, TOO_SHORT or TOO_LONG against inclusive bounds, with the gap."""
    d = drafts(spark, sf_dir).select("draft_id", tx.word_count("text").alias("words"))
    status, gap = length_status(F.col("words"), lo, hi)
    return d.select("draft_id", "words", status.alias("status"), gap.alias("gap"))


LENGTH_GATE_SQL = f"""
WITH d AS (SELECT draft_id, coalesce(len(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r\\f\\x0B]+')), 0)::BIGINT words FROM report_drafts)
SELECT draft_id, words, CASE WHEN words < {LENGTH_LO} THEN 'TOO_SHORT' WHEN words > {LENGTH_HI} THEN 'TOO_LONG' ELSE 'PASS' END status,
  (CASE WHEN words < {LENGTH_LO} THEN {LENGTH_LO} - words WHEN words > {LENGTH_HI} THEN words - {LENGTH_HI} ELSE 0 END)::BIGINT gap FROM d
"""


OPENING_WORDS = ["introduction", "overview", "abstract"]


def structure_checks(text: F.Column, preset: str = "sections") -> list[F.Column]:
    """Columns ``has_intro, has_conclusion, headers, sections, issues, valid`` under one of three presets.

    ``sections``: an introduction and a conclusion heading (``#`` or bold, any
    case), at least three headers and three sections. ``outline``: a title,
    exact ``## Introduction`` and ``## Conclusion`` lines and exactly six H2
    sections. ``opening``: at least three headers of levels 1 to 3 and an
    opening keyword in the first 500 characters (no conclusion test).
    """
    t = tx.or_empty(text)
    if preset == "sections":
        intro = t.rlike(r"(?i)#\s*introduction|\*\*introduction\*\*")
        concl = t.rlike(r"(?i)#\s*conclusion|\*\*conclusion\*\*")
        headers = tx.count_matches(t, r"(?m)^#\s+.+$") + tx.count_matches(t, r"(?m)^##\s+.+$") + tx.count_matches(t, r"\*\*.+\*\*")
        sections = tx.count_matches(t, r"\n(?=#|\*\*)") + 1
        issues = [(~intro, "missing_introduction"), (~concl, "missing_conclusion"), (headers < 3, "few_headers"), (sections < 3, "few_sections")]
    elif preset == "outline":
        title = t.rlike(r"(?m)^#\s+(.+)$")
        intro = t.rlike(r"(?m)^##\s+Introduction\s*$")
        concl = t.rlike(r"(?m)^##\s+Conclusion\s*$")
        headers = tx.count_matches(t, r"(?m)^##\s+(.+)$")
        sections = headers
        issues = [(~title, "missing_title"), (~intro, "missing_introduction"), (~concl, "missing_conclusion"), (sections != 6, "wrong_section_count")]
    elif preset == "opening":
        head = F.lower(F.substring(t, 1, 500))
        intro = F.exists(F.array(*[F.lit(w) for w in OPENING_WORDS]), lambda w: F.instr(head, w) > 0)
        concl = F.lit(None).cast("boolean")
        headers = tx.count_matches(t, r"(?m)^#{1,3}\s+(.+)$")
        sections = headers
        issues = [(headers < 3, "few_headers"), (~intro, "missing_opening")]
    else:
        raise ValueError(f"unknown structure preset {preset}")
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in issues]))
    return [intro.alias("has_intro"), concl.alias("has_conclusion"), headers.alias("headers"), sections.cast("bigint").alias("sections"),
            found.alias("issues"), (F.size(found) == 0).alias("valid")]


def validate_structure(spark: SparkSession, sf_dir: str, preset: str = "sections") -> DataFrame:
    """Introduction, conclusion, header and section counts of each report, with the issues found."""
    return drafts(spark, sf_dir).select("draft_id", *structure_checks(F.col("text"), preset))


def length_bounds(target: int, tolerance: float) -> tuple[int, int]:
    """Inclusive word bounds from a target and a tolerance given as a count (>= 1) or a fraction (< 1)."""
    spread = tolerance * target if 0 < tolerance < 1 else tolerance
    return int(round(target - spread)), int(round(target + spread))


def h2_headings(c: F.Column, pattern: str = r"(?m)^##[ \t]+(.*)$") -> F.Column:
    return F.transform(F.regexp_extract_all(c, F.lit(pattern), 1), lambda h: tx.strip_ws(h))


def missing_titles(headings: F.Column, expected: list[str]) -> F.Column:
    exp = F.array(*[F.lit(e) for e in expected])
    return F.filter(exp, lambda e: ~F.exists(headings, lambda h: F.instr(F.lower(h), F.lower(e)) > 0))


def missing_sections(spark: SparkSession, sf_dir: str, expected: list[str] | None = None) -> DataFrame:
    """Expected section titles that no second-level heading contains, case ignored."""
    expected = expected or EXPECTED_SECTIONS
    h = h2_headings(tx.or_empty("text"))
    return drafts(spark, sf_dir).select("draft_id", F.size(h).cast("bigint").alias("n_h2"), missing_titles(h, expected).alias("missing"))


def sections(d: DataFrame) -> DataFrame:
    """One row per second-level section: ``draft_id, title, position, heading, type, body, words``."""
    t = F.col("text")
    title = F.when(t.rlike(r"(?m)^# "), tx.strip_ws(F.regexp_extract(t, r"(?m)^# (.*)$", 1)))
    pieces = d.where(t.isNotNull()).select("draft_id", title.alias("title"), F.posexplode(F.split(t, r"(?m)^(?=##\s)", -1)).alias("_i", "_p"))
    secs = pieces.where(F.col("_p").rlike(r"^##\s"))
    heading = tx.strip_ws(F.regexp_extract("_p", r"^##[ \t]*([^\n]*)", 1))
    body = tx.strip_ws(F.regexp_extract("_p", r"^[^\n]*\n?((?s).*)$", 1))
    w = Window.partitionBy("draft_id").orderBy("_i")
    out = secs.select("draft_id", "title", "_i", heading.alias("heading"), body.alias("body"))
    return out.select(
        "draft_id", "title", F.row_number().over(w).cast("int").alias("position"), "heading", _heading_kind(F.col("heading")).alias("type"), "body",
        tx.word_count("body").alias("words"),
    )


def _heading_kind(heading: F.Column) -> F.Column:
    low = F.lower(heading)
    return F.when(low.contains("introduction"), "introduction").when(low.contains("conclusion"), "conclusion").otherwise("body")


def split_sections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each report's title and one row per second-level section, typed introduction, body or conclusion."""
    return sections(drafts(spark, sf_dir)).select("draft_id", "title", "position", "heading", "type", "body", "words")


def count_citations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bracket citations (3+ characters, not links) and [Source: ...] tags per report."""
    return drafts(spark, sf_dir).select(
        "draft_id", tx.count_matches("text", BRACKET_CITATION).alias("brackets"), tx.count_matches("text", SOURCE_TAG).alias("source_tags")
    )


def cap_citations(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """Keep the first n bracket citations of each report by position and delete the later ones."""
    t = F.col("text")
    between = F.split(t, BRACKET_CITATION, -1)
    cites = F.regexp_extract_all(t, F.lit(BRACKET_CITATION), 0)
    kept = F.transform(between, lambda p, i: F.concat(p, F.when(i < n, F.coalesce(F.try_element_at(cites, i + 1), F.lit(""))).otherwise(F.lit(""))))
    return drafts(spark, sf_dir).select(
        "draft_id", F.when(t.isNotNull(), F.array_join(kept, "")).alias("text"),
        F.greatest(F.size(F.coalesce(cites, F.array())) - n, F.lit(0)).cast("bigint").alias("removed"),
    )


def truncate_words(spark: SparkSession, sf_dir: str, max_words: int = 1000) -> DataFrame:
    """Hard cut to max_words with an ellipsis, and the longest whole-sentence prefix within max_words."""
    t = F.col("text")
    toks = tx.tokens(t, "ws")
    hard = F.when(F.size(toks) <= max_words, t).otherwise(F.concat(F.array_join(F.slice(toks, 1, max_words), " "), F.lit("...")))
    sents = F.split(tx.strip_ws(t), r"(?<=[.!?])[ \t\n\r\f\x0B]+", -1)
    counts = F.transform(sents, lambda s: F.size(F.regexp_extract_all(s, F.lit(tx.TOKEN_RULES["ws"]), 0)).cast("bigint"))
    pref = tx.prefix_sums(counts)
    k = F.size(F.filter(pref, lambda x: x <= max_words))
    sentences = F.array_join(F.slice(sents, 1, k), " ")
    base = drafts(spark, sf_dir).select("draft_id", t, hard.alias("hard"), F.when(t.isNotNull(), F.when(k > 0, sentences).otherwise(F.lit(""))).alias("sentences"))
    return base.select(
        "draft_id", "hard", "sentences", F.when(t.isNotNull(), tx.word_count("hard")).alias("hard_words"),
        F.when(t.isNotNull(), tx.word_count("sentences")).alias("sentence_words"),
    )


def claims(d: DataFrame) -> DataFrame:
    t = F.col("text")
    parts = F.split(t, r"(?m)^(?=##\s)", -1)
    secs = d.where(t.isNotNull()).select("draft_id", F.posexplode(parts).alias("_s", "_p"))
    is_sec = F.col("_p").rlike(r"^##\s")
    name = F.when(is_sec, tx.strip_ws(F.regexp_extract("_p", r"^##[ \t]*([^\n]*)", 1))).otherwise(F.lit("Introduction"))
    content = F.when(is_sec, F.regexp_extract("_p", r"^[^\n]*\n?((?s).*)$", 1)).otherwise(F.col("_p"))
    sents = secs.select("draft_id", "_s", name.alias("section"), F.posexplode(F.split(content, r"[.!?]+", -1)).alias("_k", "_c"))
    sents = sents.withColumn("claim", tx.strip_ws("_c"))
    hit = F.lit(False)
    for p in CLAIM_PATTERNS:
        hit = hit | F.col("claim").rlike("(?i)" + p)
    kept = sents.where((F.length("claim") >= 20) & hit)
    w = Window.partitionBy("draft_id").orderBy("_s", "_k")
    return kept.select("draft_id", (F.row_number().over(w) - 1).cast("int").alias("position"), "section", "claim")


def extract_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentences carrying numbers, trends or attributions, with their section."""
    return claims(drafts(spark, sf_dir))


def rank_claims(spark: SparkSession, sf_dir: str, n: int = 6) -> DataFrame:
    """Long sentences scored by fact patterns matched; top n per report."""
    d = drafts(spark, sf_dir).where(F.col("text").isNotNull())
    s = d.select("draft_id", F.explode(F.split("text", r"\.", -1)).alias("_s")).select("draft_id", tx.strip_ws("_s").alias("sentence"))
    s = s.where(F.length("sentence") > 50)
    score = sum((F.col("sentence").rlike("(?i)" + p).cast("int") for p in FACT_PATTERNS), F.lit(0))
    s = s.withColumn("score", score.cast("int")).where(F.col("score") > 0)
    w = Window.partitionBy("draft_id").orderBy(F.col("score").desc(), F.col("sentence").desc())
    return s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select("draft_id", "rank", "score", "sentence")


def topic_area(topic: F.Column) -> F.Column:
    t = F.lower(topic)
    expr = None
    for words, area in TOPIC_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | (F.instr(t, w) > 0)
        expr = F.when(cond, F.lit(area)) if expr is None else expr.when(cond, F.lit(area))
    return expr.otherwise(F.lit(DEFAULT_AREA))


def keyword_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each draft's topic assigned to a subject area by the first matching keyword rule."""
    return drafts(spark, sf_dir).select("draft_id", "topic", topic_area(F.col("topic")).alias("area"))


KEYWORD_TOPICS_SQL = f"""
SELECT draft_id, topic, CASE {' '.join(
    "WHEN " + ' OR '.join(f"strpos(lower(topic), '{w}') > 0" for w in words) + f" THEN '{area}'" for words, area in TOPIC_RULES)}
  ELSE '{DEFAULT_AREA}' END AS area FROM report_drafts
"""


def report_quality_gate(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Length, required sections and citations of every draft, with advice; written as the gate table."""
    out_dir = out_dir or work_dir(spark, "report_quality_gate")
    t = tx.or_empty("text")
    words = tx.word_count(t)
    miss = missing_titles(h2_headings(t, r"(?m)^##([^#\r\n].*)$"), GATE_SECTIONS)
    cites = tx.count_matches(t, SOURCE_TAG) + tx.count_matches(t, r"\[(?!Source:)[^\[\]]{3,}\](?!\()")
    length_ok = (words >= LENGTH_LO) & (words <= LENGTH_HI)
    valid = length_ok & (F.size(miss) == 0) & (cites >= MIN_CITATIONS)
    advice = F.when(valid, F.lit(None)).when(words < LENGTH_LO, "expand").when(words > LENGTH_HI, "condense").otherwise("fix_structure")
    out = drafts(spark, sf_dir).select(
        "draft_id", words.alias("words"), length_ok.alias("length_ok"), miss.alias("missing"), cites.alias("citations"),
        valid.alias("valid"), advice.cast("string").alias("advice"),
    )
    return write_parquet(out, f"{out_dir}/gate")


def document_corpus_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic and attempt: drafts, empty drafts, word-count quantiles and the length-gate pass rate."""
    d = drafts(spark, sf_dir).select("topic", "attempt", tx.word_count("text").alias("w"))
    status, _ = length_status(F.col("w"))
    return d.groupBy("topic", "attempt").agg(
        F.count(F.lit(1)).alias("n_drafts"), F.count_if(F.col("w") == 0).alias("n_empty"), F.min("w").alias("min_words"),
        F.percentile("w", 0.5).alias("median_words"), F.max("w").alias("max_words"), F.avg("w").alias("mean_words"),
        F.avg((status == "PASS").cast("double")).alias("pass_rate"),
    ).select("topic", "attempt", F.col("n_drafts").cast("bigint"), F.col("n_empty").cast("bigint"), F.col("min_words").cast("bigint"),
             "median_words", F.col("max_words").cast("bigint"), "mean_words", "pass_rate")


_WORDS_SQL = "coalesce(len(regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r\\f\\x0B]+')), 0)"

DOCUMENT_CORPUS_PROFILE_SQL = f"""
SELECT topic, attempt, count(*)::BIGINT n_drafts, count(*) FILTER (WHERE w = 0)::BIGINT n_empty, min(w)::BIGINT min_words,
  quantile_cont(w, 0.5) median_words, max(w)::BIGINT max_words, avg(w) mean_words,
  avg(CASE WHEN w BETWEEN {LENGTH_LO} AND {LENGTH_HI} THEN 1.0 ELSE 0.0 END) pass_rate
FROM (SELECT topic, attempt, {_WORDS_SQL} w FROM report_drafts) GROUP BY topic, attempt
"""

WITH_SQL = ["extract_emails", "length_gate", "keyword_topics", "document_corpus_profile"]


def section_word_counts_of(maps: DataFrame) -> DataFrame:
    """Words per section of a JSON object mapping section names to texts, with totals per draft.

    ``maps``: ``draft_id, sections_json``. Non-text values count 0 words; text
    that is not a JSON object gives one row with a null section and zeros.
    """
    v = F.try_parse_json("sections_json")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    parsed = maps.select("draft_id", F.when(is_obj, F.from_json(F.to_json(v), "map<string,variant>")).alias("_m"))
    rows = parsed.where(F.col("_m").isNotNull()).select("draft_id", F.explode("_m").alias("section", "_v"))
    text = F.when(F.schema_of_variant("_v") == "STRING", F.try_variant_get("_v", "$", "string"))
    rows = rows.select("draft_id", "section", tx.word_count(F.coalesce(text, F.lit(""))).alias("words"))
    w = Window.partitionBy("draft_id")
    good = rows.select("draft_id", "section", "words", F.sum("words").over(w).cast("bigint").alias("total_words"),
                       F.count_if(F.col("words") > 0).over(w).cast("bigint").alias("non_empty"))
    bad = parsed.where(F.col("_m").isNull()).select("draft_id", F.lit(None).cast("string").alias("section"), F.lit(0).cast("bigint").alias("words"),
                                                    F.lit(0).cast("bigint").alias("total_words"), F.lit(0).cast("bigint").alias("non_empty"))
    return good.unionByName(bad)


END_SHARE, BODY_SHARE, MIN_SECTION_WORDS, TRIM_TARGET = 0.15, 0.70, 80, 1010


def trim_to_words(c: F.Column, budget: F.Column) -> F.Column:
    """Cut text to ``budget`` words, backing off to a sentence stop in the last fifth, else ending with a stop.

    Text within the budget is returned unchanged.
    """
    toks = tx.tokens(c, "ws")
    joined = F.array_join(F.slice(toks, 1, budget.cast("int")), " ")
    upto_stop = F.regexp_extract(joined, r"(?s)^(.*[.!?])", 1)
    stop_at = F.length(upto_stop) - 1
    backed = F.when((stop_at > 0) & (stop_at > F.length(joined) * 0.8), upto_stop).otherwise(
        F.concat(F.regexp_replace(joined, r"[.,!?;:]+$", ""), F.lit("."))
    )
    return F.when(F.size(toks) <= budget, c).otherwise(backed)


def trim_by_section(spark: SparkSession, sf_dir: str, target: int = TRIM_TARGET) -> DataFrame:
    """Per section of each over-long draft: a word budget and the section cut to it.

    The excess over ``target`` words is taken 15% from the introduction, 15%
    from the conclusion and the rest from body sections in proportion to
    their words; no budget goes below 80 words. Drafts within the target keep
    every section whole.
    """
    d = drafts(spark, sf_dir)
    secs = sections(d).join(d.select("draft_id", tx.word_count("text").alias("_total")), "draft_id")
    w = Window.partitionBy("draft_id")
    excess = F.greatest(F.col("_total") - F.lit(target), F.lit(0))
    end_trim = F.floor(excess * END_SHARE)
    body_total = F.sum(F.when(F.col("type") == "body", F.col("words")).otherwise(F.lit(0))).over(w)
    rest = excess - 2 * end_trim
    share = F.when(body_total > 0, F.col("words") / body_total).otherwise(F.lit(0.25))
    cut = F.when(F.col("type") == "body", F.floor(rest * share)).otherwise(end_trim)
    budget = F.when(excess > 0, F.greatest(F.lit(MIN_SECTION_WORDS), F.col("words") - cut)).otherwise(F.col("words")).cast("bigint")
    staged = secs.withColumn("budget", budget)
    trimmed = trim_to_words(F.col("body"), F.col("budget"))
    return staged.select("draft_id", "position", "heading", "type", "words", "budget", trimmed.alias("text")).withColumn(
        "text_words", tx.word_count("text")
    )


PROTECT_EDGE_WORDS = 200
PROTECTED_SECTIONS = ["introduction", "conclusion"]
LINE_BREAK = r"\r\n|[\n\r\x0B\x0C\x1C\x1D\x1E\x85\u2028\u2029]"


def reduce_sentences(spark: SparkSession, sf_dir: str, max_words: int = 1000, seed: int = 42) -> DataFrame:
    """Drop whole sentences in seeded hash order until each over-long draft is within ``max_words``.

    Markdown structure (headings, quotes, list items, code blocks, blank
    lines), sentences of the introduction and conclusion, the first and last
    sentence and any sentence within the first or last 200 words are never
    dropped. When dropping is not enough the text is cut to its first
    ``max_words`` words. Every step runs per draft on the exploded lines and
    sentences; drafts within the budget pass unchanged.
    """
    d = drafts(spark, sf_dir).select("draft_id", "text", tx.word_count("text").alias("_total"))
    long = d.where(F.col("_total") > max_words)
    lines = long.select("draft_id", "_total", F.posexplode(F.split("text", LINE_BREAK, -1)).alias("li", "raw"))
    line = F.regexp_replace("raw", r"\s+$", "")
    fence = tx.strip_ws(line).startswith("```")
    head = r"^\s{0,3}#{1,6}\s*(.+?)\s*$"
    is_head = ~fence & line.rlike(head)
    key = F.regexp_replace(F.lower(F.regexp_extract(line, head, 1)), r"[^a-z\s]", "")
    prot_here = F.when(is_head, F.exists(F.array(*[F.lit(s) for s in PROTECTED_SECTIONS]), lambda s: F.instr(key, s) > 0))
    before = Window.partitionBy("draft_id").orderBy("li").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.select("draft_id", "_total", "li", "raw", line.alias("line"), fence.alias("fence"), is_head.alias("head"), prot_here.alias("_p"))
    lines = lines.withColumn("in_code", F.coalesce(F.sum(F.col("fence").cast("int")).over(before), F.lit(0)) % 2 == 1).withColumn(
        "protected", F.coalesce(F.last("_p", ignorenulls=True).over(before), F.lit(False))
    )
    stripped = tx.strip_ws("line")
    structural = (F.col("fence") | F.col("head") | F.col("in_code") | stripped.rlike(r"^[#>\-*+]") | F.col("line").rlike(r"^\s*\d+\.\s+")
                  | (stripped == ""))
    lines = lines.withColumn("structural", structural).cache()
    sents = lines.where(~F.col("structural")).select(
        "draft_id", "_total", "li", "protected", F.posexplode(F.split(tx.strip_ws("line"), r"(?<=[.!?])\s+", -1)).alias("si", "sent")
    ).withColumn("w", tx.word_count("sent"))
    order = Window.partitionBy("draft_id").orderBy("li", "si")
    whole = Window.partitionBy("draft_id")
    sents = sents.withColumn("start", F.coalesce(F.sum("w").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).withColumn(
        "end", F.col("start") + F.col("w")
    ).withColumn("_n", F.count(F.lit(1)).over(whole)).withColumn("_k", F.row_number().over(order)).withColumn("_sw", F.sum("w").over(whole))
    removable = (~F.col("protected") & (F.col("_k") > 1) & (F.col("_k") < F.col("_n")) & (F.col("start") >= PROTECT_EDGE_WORDS)
                 & (F.col("end") <= F.greatest(F.lit(0), F.col("_sw") - PROTECT_EDGE_WORDS)))
    sents = sents.withColumn("removable", removable).withColumn(
        "_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("draft_id").cast("string"), F.col("li").cast("string"), F.col("si").cast("string")))
    )
    by_hash = Window.partitionBy("draft_id", "removable").orderBy("_h", "li", "si").rowsBetween(Window.unboundedPreceding, -1)
    sents = sents.withColumn("_cum", F.coalesce(F.sum("w").over(by_hash), F.lit(0)))
    dropped = F.col("removable") & (F.col("_cum") < F.col("_total") - F.lit(max_words))
    kept_lines = sents.where(~dropped).groupBy("draft_id", "li").agg(F.array_sort(F.collect_list(F.struct("si", "sent"))).alias("_s")).select(
        "draft_id", "li", F.array_join(F.transform("_s", lambda x: x["sent"]), " ").alias("out")
    )
    all_sent_lines = sents.select("draft_id", "li").distinct()
    emptied = all_sent_lines.join(kept_lines, ["draft_id", "li"], "left_anti").select("draft_id", "li", F.lit("").alias("out"))
    struct_lines = lines.where(F.col("structural")).select("draft_id", "li", F.col("raw").alias("out"))
    rebuilt = struct_lines.unionByName(kept_lines).unionByName(emptied).groupBy("draft_id").agg(
        F.array_sort(F.collect_list(F.struct("li", "out"))).alias("_l")
    ).select("draft_id", tx.strip_ws(F.array_join(F.transform("_l", lambda x: x["out"]), "\n")).alias("_r"))
    over = rebuilt.withColumn("_toks", tx.tokens("_r", "ws")).select(
        "draft_id", F.when(F.size("_toks") > max_words, F.array_join(F.slice("_toks", 1, max_words), " ")).otherwise(F.col("_r")).alias("text")
    )
    short = d.where(F.col("_total") <= max_words).select("draft_id", "text")
    out = short.unionByName(long.select("draft_id").join(over, "draft_id", "left"))
    return out.select("draft_id", "text", tx.word_count("text").alias("words"))


# A small default dictionary of common English misspellings (lower-case word: correction); pass your own for real use.
COMMON_MISSPELLINGS = {
    "acheive": "achieve", "alot": "a lot", "beleive": "believe", "cant": "can't", "definately": "definitely",
    "dont": "don't", "enviroment": "environment", "goverment": "government", "occured": "occurred",
    "recieve": "receive", "seperate": "separate", "teh": "the", "thier": "their", "untill": "until", "wich": "which",
}


LINK = r"://|^www\.|@|^[\w.-]+\.(com|org|net|edu|gov|io)\b"
"""What marks a lower-case word as a link or an address."""


def correct_text_of(texts: DataFrame, dictionary: DataFrame, key: str = "draft_id", text: str = "text") -> DataFrame:
    """Replace dictionary words, keeping edge punctuation and capitalisation; then fix spacing, sentence case and the final stop.

    ``dictionary``: ``word`` (lower case) and ``correction``. Words are
    white-space tokens; each token's core (from its first to its last letter)
    is looked up with an equi-join on the lower-cased core, so the corpus is
    never gathered in one place and the dictionary is broadcast only when
    small. A core that starts upper-case gets an upper-case (whole word upper
    when the core was) or capitalised correction.
    """
    words = texts.select(key, F.posexplode(tx.tokens(text, "ws")).alias("pos", "word"))
    has_letter = F.col("word").rlike(r"\p{L}")
    prefix = F.when(has_letter, F.regexp_extract("word", r"^([^\p{L}]*)", 1)).otherwise(F.lit(""))
    suffix = F.when(has_letter, F.regexp_extract("word", r"([^\p{L}]*)$", 1)).otherwise(F.lit(""))
    core = F.when(has_letter, F.regexp_extract("word", r"^[^\p{L}]*((?s).*\p{L})[^\p{L}]*$", 1)).otherwise(F.col("word"))
    words = words.select(key, "pos", "word", prefix.alias("_pre"), suffix.alias("_suf"), core.alias("_core"))
    small = dictionary.limit(1_000_001).count() <= 1_000_000
    dic = F.broadcast(dictionary) if small else dictionary
    j = words.join(dic, F.lower(words["_core"]) == dic["word"], "left")
    c = F.col("_core")
    first_upper = F.substring(c, 1, 1) != F.lower(F.substring(c, 1, 1))
    all_upper = (F.length(c) > 1) & (c == F.upper(c)) & (c != F.lower(c))
    fixed = (F.when(~first_upper, F.col("correction")).when(all_upper, F.upper("correction"))
             .otherwise(F.concat(F.upper(F.substring("correction", 1, 1)), F.lower(F.substring("correction", 2, 1 << 30)))))
    out_word = F.when(F.col("correction").isNull(), words["word"]).otherwise(F.concat("_pre", fixed, "_suf"))
    # links and addresses keep their dots and colons; in other words a mark between letters ends a word
    link = F.lower(words["word"]).rlike(LINK)
    spaced = F.when(link, words["word"]).otherwise(F.regexp_replace(out_word, r"(\p{L}[.,!?;:])(?=\p{L}{2})", "$1 "))
    joined = j.select(key, "pos", spaced.alias("w"), link.alias("link")).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("pos", "w", "link"))).alias("_w")
    )
    opens = lambda i: (i == 0) | F.coalesce(F.get(F.col("_w"), i - 1)["w"].rlike(r"[.!?]$"), F.lit(False))
    cased = F.transform(
        "_w",
        lambda x, i: F.when(opens(i) & ~x["link"], F.concat(F.upper(F.substring(x["w"], 1, 1)), F.substring(x["w"], 2, 1 << 30))).otherwise(x["w"]),
    )
    line = F.regexp_replace(F.array_join(cased, " "), r"\s+([.,!?;:]+)(?=\s|$)", "$1")
    closed = F.when((line == "") | line.rlike(r"[.!?]$"), line).otherwise(F.concat(line, F.lit(".")))
    corrected = joined.select(key, closed.alias("text"))
    return texts.select(key).join(corrected, key, "left").select(key, F.coalesce("text", F.lit("")).alias("text"))


def correct_text(spark: SparkSession, sf_dir: str, dictionary: dict[str, str] | None = None) -> DataFrame:
    """Each report with dictionary misspellings corrected and spacing, sentence case and final stop fixed."""
    entries = dictionary or COMMON_MISSPELLINGS
    dic = spark.createDataFrame([(k.lower(), v) for k, v in entries.items()], "word string, correction string")
    return correct_text_of(drafts(spark, sf_dir), dic)


def truncate_lines(spark: SparkSession, sf_dir: str, target: int = 1000, hi: int = LENGTH_HI) -> DataFrame:
    """Cut each draft over ``hi`` words to ``target`` words line by line; heading lines (``#`` or ``**``) are free.

    Lines are kept while their words fit the budget; the first line that
    does not fit is cut to the words left and ends the text, unless the budget
    was already exactly used, in which case later headings and blank lines
    are still kept. Drafts within ``hi`` words pass unchanged.
    """
    d = drafts(spark, sf_dir).select("draft_id", "text", tx.word_count("text").alias("_total"))
    long = d.where(F.col("_total") > hi)
    lines = long.select("draft_id", F.posexplode(F.split("text", "\n", -1)).alias("li", "line"))
    head = tx.strip_ws("line").startswith("#") | tx.strip_ws("line").startswith("**")
    w = F.when(head, F.lit(0)).otherwise(tx.word_count("line"))
    lines = lines.select("draft_id", "li", "line", head.alias("head"), w.alias("w"))
    before = Window.partitionBy("draft_id").orderBy("li").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("s", F.coalesce(F.sum("w").over(before), F.lit(0)))
    over = ~F.col("head") & (F.col("s") + F.col("w") > target)
    whole = Window.partitionBy("draft_id")
    lines = lines.withColumn("_k", F.min(F.when(over, F.col("li"))).over(whole)).withColumn(
        "_sk", F.min(F.when(over, F.struct("li", "s"))).over(whole)["s"]
    )
    partial = F.array_join(F.slice(tx.tokens("line", "ws"), 1, (F.lit(target) - F.col("_sk")).cast("int")), " ")
    out = (
        F.when(F.col("_k").isNull() | (F.col("li") < F.col("_k")), F.col("line"))
        .when(F.col("li") == F.col("_k"), F.when(F.col("_sk") < target, partial))
        .when((F.col("_sk") >= target) & (F.col("head") | (F.col("w") == 0)), F.col("line"))
    )
    kept = lines.select("draft_id", "li", out.alias("out")).where(F.col("out").isNotNull())
    rebuilt = kept.groupBy("draft_id").agg(F.array_sort(F.collect_list(F.struct("li", "out"))).alias("_l")).select(
        "draft_id", F.array_join(F.transform("_l", lambda x: x["out"]), "\n").alias("text")
    )
    short = d.where(F.col("_total") <= hi).select("draft_id", "text")
    cut = long.select("draft_id").join(rebuilt, "draft_id", "left")
    return short.unionByName(cut).select("draft_id", "text", tx.word_count("text").alias("words"))
